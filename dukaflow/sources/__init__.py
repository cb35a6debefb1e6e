"""Readers for the input tables, the catalogs and the change topics."""

from dukaflow.sources.tables import (
    read_catalogs,
    read_input,
    read_table,
    scan_parallel,
)
from dukaflow.sources.topics import TopicSource, stream_scan, topic_batch

__all__ = [
    "TopicSource",
    "read_catalogs",
    "read_input",
    "read_table",
    "scan_parallel",
    "stream_scan",
    "topic_batch",
]
