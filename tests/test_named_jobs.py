"""Jobs over single operators against their SQL, and the snapshot sink over several micro-batches."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from dukaflow.jobs import operators, warehouse
from dukaflow.session import new_run_dir
from dukaflow.sinks.store import TableStore
from dukaflow.streaming.sinks import snapshot_sink
from tests.conftest import assert_same_rows, duck_rows

CASES = [
    (operators.staging_scan, operators.STAGING_SCAN_SQL), (operators.add_placeholders, operators.ADD_PLACEHOLDERS_SQL),
    (operators.create_source_table, operators.CREATE_SOURCE_TABLE_SQL), (operators.calendar_day, operators.CALENDAR_DAY_SQL),
    (operators.calendar_week, operators.CALENDAR_WEEK_SQL), (operators.calendar_month, operators.CALENDAR_MONTH_SQL),
    (operators.calendar_year, operators.CALENDAR_YEAR_SQL), (operators.line_amount, operators.LINE_AMOUNT_SQL),
    (operators.line_weight, operators.LINE_WEIGHT_SQL),
]


@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_jobs_match_sql(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), sql, odd)


def test_decoded_records_expand_to_the_flattened_ones(spark, small):
    whole = operators.decode_json(spark, small).select("record.*")
    flat = operators.flatten_record(spark, small).select(*whole.columns)
    assert flat.count() == whole.count() > 0 and whole.exceptAll(flat).isEmpty()


def test_snapshot_has_one_number_and_the_staged_rows(spark, small):
    got = warehouse.publish_consistent_snapshot(spark, small).collect()
    counts = {t: n for t, n, *_ in duck_rows(warehouse.PUBLISH_STAR_SCHEMA_SQL, small)}
    assert {r.table_name: r.row_count for r in got} == counts and len({r.snapshot_id for r in got}) == 1


def test_snapshot_sink_replaces_the_table_with_every_micro_batch(spark):
    root = new_run_dir(spark, "test-snapshot")
    store = TableStore(spark, f"{root}/store")
    for rows in ([("a", 1), ("b", 2)], [("a", 10), ("c", 5)]):
        spark.createDataFrame(rows, "k string, v long").coalesce(1).write.mode("append").parquet(f"{root}/in")
    stream = spark.readStream.schema("k string, v long").option("maxFilesPerTrigger", "1").parquet(f"{root}/in")
    snapshot_sink(stream.groupBy("k").agg(F.sum("v").alias("v")), store, "totals", f"{root}/checkpoint")
    assert {tuple(r) for r in store.read("totals").collect()} == {("a", 11), ("b", 2), ("c", 5)}
    snapshots = [p for r in store._log() for p in [store.folder("totals", r.commit_id)]]
    assert [spark.read.parquet(p).count() for p in snapshots] == [2, 3]
