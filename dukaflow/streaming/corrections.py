"""Keeps the star tables right while source lines are corrected or deleted.

The change events of the transaction table are read as a stream.  An event that is
sent again, at whatever offset, is the same event: the stream remembers the digests
of all events in its state and lets each pass once.  A micro-batch appends what its
lines add and take back; reading adds everything up.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dukaflow.operators import corrections, star
from dukaflow.plans.staging import REJECTED, REJECTED_SCHEMA
from dukaflow.sinks.store import TableStore
from dukaflow.sources import TopicSource, stream_scan
from dukaflow.streaming import run_query, start, writer_of

EXISTING = "existing lines"


def _add(store: TableStore, lines: DataFrame, batch_id: int, writer: str, **others: DataFrame) -> None:
    """Append what signed ``lines`` change in each table, and the tables ``others``, in one commit."""
    lines = lines.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        lines.count()  # decoded once, before the tables are written side by side
        tables = {n: corrections.contribute(n, lines) for n in star.STAR_TABLE_NAMES}
        store.append({**tables, **others}, batch_id, writer, note="corrections")
    finally:
        lines.unpersist()


def _apply(store: TableStore, batch: DataFrame, batch_id: int) -> None:
    writer = writer_of(batch)
    if batch_id in store.committed_batches(writer):
        # Stored before a stop; the state of the stream still has to see every partition.
        batch.write.format("noop").mode("overwrite").save()
        return
    events = corrections.change_events(batch).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        _add(store, corrections.signed_lines(events), batch_id, writer, **{REJECTED: corrections.unapplied(events)})
    finally:
        events.unpersist()


def apply_corrections(spark: SparkSession, source: TopicSource, store: TableStore, checkpoint: str,
                      existing: DataFrame | None = None) -> None:
    """Apply all events that are available, after ``existing``, the lines that were there before the first event."""
    if existing is not None and not store.committed_batches(EXISTING):
        _add(store, corrections.usable(existing).withColumn("sign", F.lit(1)), 0, EXISTING)
    events = (stream_scan(spark, source).filter("value is not null")
              .withColumn("event", F.sha2("value", 256)).dropDuplicates(["event"]).drop("event"))
    run_query(start(events.writeStream.foreachBatch(lambda df, batch_id: _apply(store, df, batch_id)), checkpoint))


def read_corrected(store: TableStore, name: str) -> DataFrame:
    """Staging table ``name`` over the lines that remain."""
    return star.finish(name, corrections.current(name, store.read(name, corrections.staged_schema(name))))


def rejected_events(store: TableStore) -> DataFrame:
    """Envelopes that could not be applied, each with its reason."""
    return store.read(REJECTED, REJECTED_SCHEMA)


def compact_corrections(store: TableStore) -> str:
    """Fold all contributions into one per key; candidates without lines go."""
    def folded(name: str) -> DataFrame:
        return corrections.merge(name, store.read(name, corrections.staged_schema(name))).filter("lines <> 0")

    return store.replace({n: folded(n) for n in star.STAR_TABLE_NAMES}, note="compact")
