"""Micro-batch sinks into a ``TableStore``.

``snapshot_sink`` replaces a table with the full result of a complete-mode
query on every micro-batch; ``append_sink`` adds each micro-batch of a
projection as its own commit, once per batch id, so earlier batches are kept
and a replayed batch is not added twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from dukaflow.sinks.store import TableStore
from dukaflow.streaming import run_query, start, writer_of


def snapshot_sink(result: DataFrame, store: TableStore, table: str, checkpoint: str) -> TableStore:
    """Run a streaming aggregation in complete mode, replacing ``table`` after each micro-batch."""
    writer = result.writeStream.outputMode("complete").foreachBatch(
        lambda df, batch_id: store.replace({table: df}, note=f"snapshot {batch_id}"))
    run_query(start(writer, checkpoint))
    return store


def append_sink(rows: DataFrame, store: TableStore, table: str, checkpoint: str) -> TableStore:
    """Append each micro-batch of a stateless stream to ``table`` exactly once."""
    writer = rows.writeStream.foreachBatch(
        lambda df, batch_id: store.append({table: df}, batch_id, writer_of(df), note="append"))
    run_query(start(writer, checkpoint))
    return store
