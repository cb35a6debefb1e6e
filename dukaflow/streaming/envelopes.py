"""Streaming jobs over unflattened change envelopes.

``envelope_stream_ingest`` turns inserts and snapshot reads of the
transaction table into lines and keeps updates, deletes and undecodable
envelopes apart with their operation.  ``envelope_star_schema`` stages the
star tables from those lines.  ``mirror_customer_accounts`` keeps a current
copy of the customer accounts table: per crm the latest event by source
position decides, and a delete removes the key.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dukaflow.operators import changes, star
from dukaflow.plans.staging import stage_batch
from dukaflow.sinks.store import TableStore
from dukaflow.sources import TopicSource, scan_parallel, stream_scan
from dukaflow.streaming import run_query, start, writer_of

LINES = "lines"
ENVELOPE_REJECTS = "envelope_rejects"
ENVELOPE_OPS = "envelope_ops"
ACCOUNTS = "accounts"
ACCOUNTS_TOPIC = "shopdb.public.customer_accounts"

_LINE_KEYS = ("crm", "invoice_number", "order_date", "product_code")


def _ingest_batch(store: TableStore, batch: DataFrame, batch_id: int, stage: bool) -> None:
    writer = writer_of(batch)
    if batch_id in store.committed_batches(writer):
        return
    env = changes.transaction_envelopes(scan_parallel(batch)).persist(StorageLevel.MEMORY_AND_DISK)
    env.count()
    try:
        lines = env.filter(F.col("status") == "line").drop("status")
        rejects = env.filter(F.col("status").isin("update", "delete", "undecodable")).select(
            "partition", "offset", "op", "status")
        ops = env.groupBy("status").agg(F.count(F.lit(1)).cast("long").alias("envelopes"))
        if stage:
            usable = lines
            for c in _LINE_KEYS:
                usable = usable.filter(F.col(c).isNotNull())
            stage_batch(store, usable.drop("partition", "offset", "op"), batch_id, writer,
                        extra={ENVELOPE_OPS: ops}, note="envelopes")
        else:
            store.append({LINES: lines, ENVELOPE_REJECTS: rejects, ENVELOPE_OPS: ops}, batch_id, writer,
                         note="envelopes")
    finally:
        env.unpersist()


def envelope_stream_ingest(spark: SparkSession, source: TopicSource, store: TableStore, checkpoint: str) -> None:
    """Decode transaction envelopes into lines; updates, deletes and junk are kept apart."""
    writer = stream_scan(spark, source).writeStream.foreachBatch(
        lambda df, batch_id: _ingest_batch(store, df, batch_id, stage=False))
    run_query(start(writer, checkpoint))


def envelope_star_schema(spark: SparkSession, source: TopicSource, store: TableStore, checkpoint: str) -> None:
    """Stage the seven star tables from inserts and snapshot reads of the transaction table."""
    writer = stream_scan(spark, source).writeStream.foreachBatch(
        lambda df, batch_id: _ingest_batch(store, df, batch_id, stage=True))
    run_query(start(writer, checkpoint))


def operation_counts(store: TableStore) -> DataFrame:
    """Envelopes per status ('line', 'update', 'delete', 'undecodable', 'skipped') over all batches."""
    return store.read(ENVELOPE_OPS, "status string, envelopes long").groupBy("status").agg(
        F.sum("envelopes").cast("long").alias("envelopes"))


def _mirror_batch(store: TableStore, batch: DataFrame, batch_id: int) -> None:
    writer = writer_of(batch)
    if batch_id in store.committed_batches(writer):
        return
    events = changes.account_events(scan_parallel(batch))
    latest = star.latest_per_key(events, ("crm",), changes.ACCOUNT_EVENT_ORDER + changes.ACCOUNT_VALUES)
    store.append({ACCOUNTS: latest}, batch_id, writer, note="accounts")


def mirror_customer_accounts(spark: SparkSession, source: TopicSource, store: TableStore,
                             checkpoint: str) -> None:
    """Apply customer account inserts, updates and deletes to the mirror, batch by batch."""
    writer = stream_scan(spark, source).writeStream.foreachBatch(
        lambda df, batch_id: _mirror_batch(store, df, batch_id))
    run_query(start(writer, checkpoint))


def read_mirror(store: TableStore) -> DataFrame:
    """Current customer accounts: the latest event per key over all batches, deletes removed."""
    schema = ("crm string, source_ts_ms long, source_lsn long, partition int, offset long, deleted boolean, "
              "customer_name string, location string, credit_limit decimal(18,2)")
    events = store.read(ACCOUNTS, schema)
    return changes.mirror_accounts(events)
