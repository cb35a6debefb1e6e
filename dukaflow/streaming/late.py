"""Late lines of the change stream and what they changed.

Lines may be corrected for some days; older ones still count in every table, but
whoever has closed those days' books needs to know.  The stream stages all lines as
usual and notes the late ones in the same commit.  Once it has caught up, each late
line is joined with the table rows that it is part of.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dukaflow.functions import local_date
from dukaflow.operators import changes, star
from dukaflow.plans.staging import read_staged, stage_batch
from dukaflow.schemas import DECODED_LINE_FIELDS
from dukaflow.sinks.store import TableStore
from dukaflow.sources import TopicSource, scan_parallel, stream_scan
from dukaflow.streaming import run_query, start, writer_of

LATE = "late_lines"
OPEN_DAYS = 7
POSITION = ("partition", "offset", "timestamp")
SCHEMA = ("partition int, offset long, open_from date, "
          + ", ".join(f"{n} {t.simpleString()}" for n, t in DECODED_LINE_FIELDS))
KEYS = ("invoice_number", "product_code", "crm", "location")
TOTALS = {"total_amount": "double", "total_weight": "double", "total_quantity": "long"}


def _stage(store: TableStore, batch: DataFrame, batch_id: int, open_days: int) -> None:
    writer = writer_of(batch)
    if batch_id in store.committed_batches(writer):
        return
    lines = changes.accepted_lines(changes.decode_lines(scan_parallel(batch), POSITION), POSITION).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        lines.count()
        late = (star.keyed_lines(lines).withColumn("open_from", F.date_sub(local_date("timestamp"), open_days))
                .filter("order_date < open_from").drop("timestamp"))
        stage_batch(store, lines.drop(*POSITION), batch_id, writer, extra={LATE: late}, note="stream")
    finally:
        lines.unpersist()


def stream_late_lines(spark: SparkSession, source: TopicSource, store: TableStore, checkpoint: str,
                      open_days: int = OPEN_DAYS) -> None:
    """Stage all available lines and note those dated more than ``open_days`` days before the day they arrived."""
    messages = stream_scan(spark, source, ("value", *POSITION))
    run_query(start(messages.writeStream.foreachBatch(lambda df, batch_id: _stage(store, df, batch_id, open_days)), checkpoint))


def _changed(late: DataFrame, store: TableStore, name: str) -> DataFrame:
    t = star.STAR_TABLES[name]
    # A "latest" row was changed by the lines whose values it has.
    same = t.key if t.kind == "sum" else (*t.key, *(c for c in t.values if c not in t.key))
    cond: Column = reduce(Column.__and__, [F.col(f"l.{c}").eqNullSafe(F.col(f"r.{c}")) for c in same])

    def total(column: str, kind: str) -> Column:
        return (F.col(f"r.{column}") if column in t.values and t.kind == "sum" else F.lit(None)).cast(kind).alias(column)

    return late.alias("l").join(read_staged(store, name).alias("r"), cond).select(
        "l.partition", "l.offset", F.lit(name).alias("table_name"), "l.order_date", "l.open_from",
        *[(F.col(f"l.{k}") if k in t.key else F.lit(None).cast(late.schema[k].dataType)).alias(k) for k in KEYS],
        *[total(c, kind) for c, kind in TOTALS.items()])


def changed_rows(store: TableStore) -> DataFrame:
    """One row per late line and table row that it changed, with the row's key and present totals."""
    late = store.read(LATE, SCHEMA)
    return reduce(DataFrame.unionByName, [_changed(late, store, n) for n in star.STAR_TABLE_NAMES])
