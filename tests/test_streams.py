"""Streaming jobs: equal to their batch definitions, for any split, across restarts and replays."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from dukaflow.jobs import operators
from dukaflow.jobs import streams as jobs
from dukaflow.operators import star
from dukaflow.plans.staging import read_staging
from dukaflow.sinks.store import TableStore
from dukaflow.sources import TopicSource
from dukaflow.sources.tables import read_input, table_path
from dukaflow.streaming import running
from dukaflow.streaming.staging import stream_star_schema
from tests.conftest import assert_same_rows, duck_rows, normalized

CASES = [
    (jobs.stream_sales_totals, jobs.STREAM_SALES_TOTALS_SQL),
    (jobs.stream_invoice_totals, jobs.STREAM_INVOICE_TOTALS_SQL),
    (jobs.stream_shipment_weights, jobs.STREAM_SHIPMENT_WEIGHTS_SQL),
    (jobs.stream_product_units, jobs.STREAM_PRODUCT_UNITS_SQL),
    (jobs.stream_time_dimension, jobs.STREAM_TIME_DIMENSION_SQL),
    (jobs.stream_customer_dimension, jobs.STREAM_CUSTOMER_DIMENSION_SQL),
    (jobs.stream_product_dimension, jobs.STREAM_PRODUCT_DIMENSION_SQL),
    (jobs.stream_invoice_count, jobs.STREAM_INVOICE_COUNT_SQL),
    (jobs.stream_quarantine, jobs.STREAM_QUARANTINE_SQL),
    (jobs.stream_scan, jobs.STREAM_SCAN_SQL),
    (jobs.stream_star_schema, jobs.STREAM_STAR_SCHEMA_SQL),
    (jobs.envelope_stream_ingest, jobs.ENVELOPE_STREAM_INGEST_SQL),
    (jobs.envelope_star_schema, jobs.ENVELOPE_STAR_SCHEMA_SQL),
    (operators.append_sink, jobs.APPEND_SINK_SQL),
    (operators.warehouse_overwrite, operators.WAREHOUSE_OVERWRITE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_jobs_match_sql(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), sql, odd)


def _split_topic(spark, tables_dir: str, parts: int, order: str = "offset", table: str = "change_messages") -> str:
    """The change topic rewritten as ``parts`` files, to stream them one file per micro-batch."""
    folder = tempfile.mkdtemp(prefix="topic-")
    msgs = read_input(spark, tables_dir, table)
    # Files split the topic by hash, so late lines and repeats land in any batch.
    bounds = msgs.withColumn("_part", F.pmod(F.xxhash64(order, "partition"), F.lit(parts)) + 1)
    for i in range(1, parts + 1):
        bounds.filter(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{folder}/{i:03d}")
    return folder


def test_stream_staging_independent_of_split_and_restart(spark, small):
    topic_dir = _split_topic(spark, small, 4)
    root = tempfile.mkdtemp(prefix="stage-")
    store = TableStore(spark, f"{root}/store")
    src = TopicSource(path=f"{topic_dir}/*", max_per_trigger=1)
    # First run processes two files and stops; the restart resumes from the checkpoint.
    held = tempfile.mkdtemp(prefix="held-")
    os.rename(f"{topic_dir}/003", f"{held}/003")
    os.rename(f"{topic_dir}/004", f"{held}/004")
    stream_star_schema(spark, src, store, f"{root}/ck1")
    assert len(store.paths("sales")) == 2
    os.rename(f"{held}/003", f"{topic_dir}/003")
    os.rename(f"{held}/004", f"{topic_dir}/004")
    stream_star_schema(spark, src, store, f"{root}/ck1")
    assert len(store.paths("sales")) == 4
    single = TableStore(spark, f"{root}/single")
    stream_star_schema(spark, TopicSource(path=f"{topic_dir}/*"), single, f"{root}/ck3")
    for name in star.STAR_TABLE_NAMES:
        assert normalized(read_staging(single, name).collect()) == normalized(read_staging(store, name).collect())
    for name, sql in (("sales", jobs.STREAM_SALES_TOTALS_SQL), ("time", jobs.STREAM_TIME_DIMENSION_SQL),
                      ("customer", jobs.STREAM_CUSTOMER_DIMENSION_SQL),
                      ("products", jobs.STREAM_PRODUCT_DIMENSION_SQL)):
        assert_same_rows(read_staging(store, name), sql, small)


def test_replayed_batch_changes_nothing(spark, small):
    root = tempfile.mkdtemp(prefix="replay-")
    store = TableStore(spark, f"{root}/store")
    src = TopicSource(path=table_path(small, "change_messages"))
    stream_star_schema(spark, src, store, f"{root}/ck")
    before = normalized(read_staging(store, "sales").collect())
    # A replay of batch 0 (as after a lost commit of the checkpoint) is skipped by the store.
    from dukaflow.streaming.staging import stage_messages
    with open(f"{root}/ck/metadata") as f:
        spark.sparkContext.setLocalProperty("sql.streaming.queryId", json.load(f)["id"])
    stage_messages(store, read_input(spark, small, "change_messages"), 0, star.STAR_TABLE_NAMES, True)
    spark.sparkContext.setLocalProperty("sql.streaming.queryId", None)
    assert normalized(read_staging(store, "sales").collect()) == before
    # Restarting from the same checkpoint processes nothing new.
    stream_star_schema(spark, src, store, f"{root}/ck")
    assert normalized(read_staging(store, "sales").collect()) == before


def test_running_totals_survive_restart(spark, small):
    topic_dir = _split_topic(spark, small, 3)
    root = tempfile.mkdtemp(prefix="running-")
    store = TableStore(spark, f"{root}/store")
    src = TopicSource(path=f"{topic_dir}/*", max_per_trigger=1)
    held = tempfile.mkdtemp(prefix="held-")
    os.rename(f"{topic_dir}/003", f"{held}/003")
    running.running_totals(spark, src, store, f"{root}/ck", "sales")
    os.rename(f"{held}/003", f"{topic_dir}/003")
    running.running_totals(spark, src, store, f"{root}/ck", "sales")
    assert len(store.paths("sales")) == 3
    assert_same_rows(running.current_totals(store, "sales"), jobs.STREAM_SALES_TOTALS_SQL, small)


def test_capture_transactions_round_trip(spark, small):
    got = jobs.capture_transactions(spark, small).collect()
    lines = duck_rows("SELECT count(*) FROM transaction_lines", small)[0][0]
    assert len(got) == lines
    assert all(r.key is None and r.topic == "shopdb.public.transactions" for r in got)
    assert all(set(json.loads(r.value)) == {
        "customer_name", "crm", "credit_limit", "location", "invoice_number", "order_date", "order_time",
        "product_name", "product_code", "quantity", "weight", "total_weight", "price", "total_price"} for r in got)


def test_mirror_and_envelope_streams(spark, odd):
    from dukaflow.jobs import changes as batch_jobs
    assert_same_rows(jobs.mirror_customer_accounts(spark, odd), batch_jobs.MIRROR_CUSTOMER_ACCOUNTS_SQL, odd)
    lines = jobs.envelope_stream_ingest(spark, odd)
    assert lines.filter(~F.col("op").isin("c", "r")).count() == 0
    counts = {r.table_name: r.row_count for r in jobs.envelope_star_schema(spark, odd).collect()}
    assert set(counts) == {*star.STAR_TABLE_NAMES, "updates", "deletes"}


def test_mirror_in_any_batching_equals_all_at_once(spark, odd):
    from dukaflow.jobs import changes as batch_jobs
    from dukaflow.streaming import envelopes

    topic_dir = _split_topic(spark, odd, 4, table="change_envelopes")
    root = tempfile.mkdtemp(prefix="mirror-")
    store = TableStore(spark, f"{root}/store")
    src = TopicSource(topic=envelopes.ACCOUNTS_TOPIC, path=f"{topic_dir}/*", max_per_trigger=1)
    envelopes.mirror_customer_accounts(spark, src, store, f"{root}/ck")
    assert len(store.paths(envelopes.ACCOUNTS)) == 4
    assert_same_rows(envelopes.read_mirror(store), batch_jobs.MIRROR_CUSTOMER_ACCOUNTS_SQL, odd)


def test_envelope_ingest_resumes_without_repeats(spark, odd):
    from dukaflow.streaming import envelopes

    topic_dir = _split_topic(spark, odd, 3, table="change_envelopes")
    held = tempfile.mkdtemp(prefix="held-")
    os.rename(f"{topic_dir}/003", f"{held}/003")
    root = tempfile.mkdtemp(prefix="ingest-")
    store = TableStore(spark, f"{root}/store")
    src = TopicSource(path=f"{topic_dir}/*", max_per_trigger=1)
    envelopes.envelope_stream_ingest(spark, src, store, f"{root}/ck")
    os.rename(f"{held}/003", f"{topic_dir}/003")
    envelopes.envelope_stream_ingest(spark, src, store, f"{root}/ck")
    envelopes.envelope_stream_ingest(spark, src, store, f"{root}/ck")
    assert len(store.paths(envelopes.LINES)) == 3
    assert_same_rows(store.read(envelopes.LINES), jobs.ENVELOPE_STREAM_INGEST_SQL, odd)
