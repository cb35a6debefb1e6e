"""Stateless streaming staging: each micro-batch appends its own contributions.

One ``foreachBatch`` decodes the batch once, keeps it in memory for the
duration of the batch, and writes the contributions of every requested star
table plus the rejected messages in a single commit.  Sums are added up and
"latest" rows merged when the staging tables are read, so there is no state
store and no table ever grows with the number of groups in memory.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from dukaflow.operators import changes, star
from dukaflow.plans.staging import REJECTED, stage_batch
from dukaflow.sinks.store import TableStore
from dukaflow.sources import TopicSource, scan_parallel, stream_scan
from dukaflow.streaming import run_query, start, writer_of


def stage_messages(store: TableStore, batch: DataFrame, batch_id: int,
                   names: tuple[str, ...], with_rejected: bool, strict: bool = True) -> None:
    """Decode one micro-batch of topic rows and stage it (skipped when already committed).

    ``strict`` rejects lines without crm, invoice key, date or product code;
    otherwise only values that hold no JSON object are rejected.
    """
    writer = writer_of(batch)
    if batch_id in store.committed_batches(writer):
        return
    decoded = changes.decode_lines(scan_parallel(batch)).persist(StorageLevel.MEMORY_AND_DISK)
    # Decode once: the tables of the commit are written concurrently from the cached batch.
    decoded.count()
    try:
        extra = {REJECTED: changes.rejected_messages(decoded, strict=strict)} if with_rejected else {}
        lines = changes.accepted_lines(decoded, keep=(), strict=strict)
        stage_batch(store, lines, batch_id, writer, names, extra, note="stream")
    finally:
        decoded.unpersist()


def stream_star_schema(spark: SparkSession, source: TopicSource, store: TableStore, checkpoint: str,
                       names: tuple[str, ...] = star.STAR_TABLE_NAMES, with_rejected: bool = True,
                       available_now: bool = True, processing_time: str | None = None,
                       strict: bool = True) -> StreamingQuery:
    """Keep the staging tables ``names`` (and the rejected messages) up to date from the topic.

    By default the query processes what is available and returns once it has
    stopped (raising its failure, if any); with ``processing_time`` it keeps
    running on that trigger and the running query is returned.
    """
    messages = stream_scan(spark, source)
    writer = messages.writeStream.foreachBatch(
        lambda df, batch_id: stage_messages(store, df, batch_id, names, with_rejected, strict))
    query = start(writer, checkpoint, available_now, processing_time)
    if available_now and not processing_time:
        run_query(query)
    return query


def stream_raw(spark: SparkSession, source: TopicSource, store: TableStore, checkpoint: str,
               table: str = "raw") -> TableStore:
    """Copy the topic's raw rows into ``table``, each row exactly once across restarts."""
    messages = stream_scan(spark, source)
    writer = messages.writeStream.foreachBatch(
        lambda df, batch_id: store.append({table: df}, batch_id, writer_of(df), note="raw"))
    run_query(start(writer, checkpoint))
    return store
