"""Stateful running totals over the change stream.

The four grouped sums (and the per-invoice line count) are streaming
aggregations in ``update`` mode: the state store, checkpointed with the
query, holds the current totals, and each micro-batch emits only the groups
it changed.  Those rows are appended to a ``TableStore`` table tagged with
the batch id; the current table keeps, per key, the row of the latest batch.
Late lines simply update their old group: no watermark drops anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dukaflow.operators import changes, star
from dukaflow.sinks.store import TableStore
from dukaflow.sources import TopicSource, stream_scan
from dukaflow.streaming import run_query, start, writer_of

INVOICE_COUNT = "invoice_count"


def _aggregate(name: str, keyed: DataFrame) -> DataFrame:
    if name == INVOICE_COUNT:
        return keyed.groupBy("invoice_number").agg(F.count(F.lit(1)).alias("lines"))
    return star.contribute(name, keyed)


def _keys(name: str) -> tuple[str, ...]:
    return ("invoice_number",) if name == INVOICE_COUNT else star.STAR_TABLES[name].key


def running_totals(spark: SparkSession, source: TopicSource, store: TableStore, checkpoint: str,
                   name: str) -> TableStore:
    """Maintain the running totals of table ``name`` (a sum table or ``invoice_count``)."""
    messages = stream_scan(spark, source)
    decoded = changes.decode_lines(messages)
    lines = changes.accepted_lines(decoded, keep=())
    totals = _aggregate(name, star.keyed_lines(lines))

    def write(df: DataFrame, batch_id: int) -> None:
        writer = writer_of(df)
        if batch_id in store.committed_batches(writer):
            # A replayed batch: its rows are stored already, but the state
            # store still has to see every partition run to commit its version.
            df.write.format("noop").mode("overwrite").save()
            return
        # Numbered by the store, whose batches also those of a later checkpoint follow.
        number = F.lit(len(store.paths(name))).cast("long")
        store.append({name: df.withColumn("_batch", number)}, batch_id, writer, note="update")

    writer = totals.writeStream.outputMode("update").foreachBatch(write)
    run_query(start(writer, checkpoint))
    return store


def _schema(name: str) -> T.StructType:
    if name == INVOICE_COUNT:
        base = T.StructType([T.StructField("invoice_number", T.LongType()), T.StructField("lines", T.LongType())])
    else:
        base = star.staged_schema(name)
    return base.add("_batch", T.LongType())


def current_totals(store: TableStore, name: str) -> DataFrame:
    """Per key, the totals emitted by the latest micro-batch that changed it."""
    rows = store.read(name, _schema(name))
    keys = _keys(name)
    values = tuple(c for c in rows.columns if c not in keys and c != "_batch")
    latest = F.max_by(F.struct(*values), F.col("_batch")).alias("_v")
    merged = rows.groupBy(*[F.col(k) for k in keys]).agg(latest).select(*keys, "_v.*")
    if name == INVOICE_COUNT:
        return merged
    return star.finish(name, merged)
