"""Staging builds, publishing, merging, backfill and the incremental run against their SQL."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from dukaflow.jobs import warehouse as jobs
from dukaflow.operators import star
from dukaflow.plans import backfill, etl, upsert
from dukaflow.plans.staging import build_staging, read_staging
from dukaflow.schemas import TRANSACTION_LINES
from dukaflow.sinks.store import TableStore
from dukaflow.sources import read_catalogs, read_input
from dukaflow.sources.tables import table_path
from tests.conftest import assert_same_rows, normalized

CASES = [
    (jobs.batch_star_schema, jobs.BATCH_STAR_SCHEMA_SQL),
    (jobs.publish_star_schema, jobs.PUBLISH_STAR_SCHEMA_SQL),
    (jobs.publish_invoice_table, jobs.PUBLISH_INVOICE_TABLE_SQL),
    (jobs.conform_schema, jobs.CONFORM_SCHEMA_SQL),
    (jobs.upsert_latest, jobs.UPSERT_LATEST_SQL),
    (jobs.star_consistency, jobs.STAR_CONSISTENCY_SQL),
    (jobs.backfill_by_day, jobs.BACKFILL_BY_DAY_SQL),
    (jobs.compact_staging, jobs.COMPACT_STAGING_SQL),
    (jobs.incremental_etl, jobs.INCREMENTAL_ETL_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_warehouse_jobs_match_sql(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), sql, odd)


def test_append_transactions_match_sql(spark, odd):
    from dukaflow.jobs import operators
    assert_same_rows(operators.append_transactions(spark, odd), jobs.APPEND_TRANSACTIONS_SQL, odd)


CSV = {"header": "true", "multiLine": "true", "escape": '"', "nullValue": "\\N", "emptyValue": "",
       "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


@pytest.mark.parametrize("formats", [("orc", "json", None), ("parquet", "csv", CSV)], ids=["orc-json", "parquet-csv"])
def test_published_values_do_not_depend_on_the_format(spark, odd, formats):
    staging, warehouse, options = formats
    got = jobs.publish_any_format(spark, odd, staging, warehouse, warehouse_options=options)
    assert_same_rows(got, jobs.PUBLISH_ANY_FORMAT_SQL, odd)


def test_backfill_does_not_depend_on_chunking_and_resumes(spark, small):
    lines = read_input(spark, small, "transaction_lines")
    root = tempfile.mkdtemp(prefix="bf-")
    whole = TableStore(spark, f"{root}/whole")
    build_staging(whole, lines)
    weekly = TableStore(spark, f"{root}/weekly")
    # A backfill stopped after three commits, then resumed from a fresh store object.
    assert not backfill.backfill_by_day(weekly, lines, 7, max_commits=3)
    assert len(weekly.committed_batches("backfill")) == 3
    assert backfill.backfill_by_day(TableStore(spark, weekly.root), lines, 7)
    weekly.refresh()
    # The lines were laid out by date once, by the first run.
    assert len(weekly.paths(backfill.BY_DATE)) == 1
    for name in star.STAR_TABLE_NAMES:
        assert normalized(read_staging(weekly, name).collect()) == normalized(read_staging(whole, name).collect())


def test_backfill_writes_several_commits_in_one_go(spark):
    columns = "crm string, invoice_number string, order_date date, product_code string, quantity int, total_price decimal(18,2)"
    rows = [("CRM1", "INV00001", dt.date(2024, 1, d), "PRO001", d, Decimal(d)) for d in (1, 2, 2, 5)]
    rows += [(None, "INV00002", dt.date(2024, 1, 9), "PRO001", 1, None), ("CRM1", "INV00003", None, "PRO001", 1, Decimal(1))]
    lines = spark.createDataFrame(rows, columns)
    lines = lines.select(*[F.col(f.name) if f.name in lines.columns else F.lit(None).cast(f.dataType).alias(f.name)
                           for f in TRANSACTION_LINES.schema])
    store = TableStore(spark, tempfile.mkdtemp(prefix="go-"))
    assert backfill.backfill_by_day(store, lines)
    assert store.notes("backfill") == ["2024-01-01", "2024-01-02", "2024-01-05", "2024-01-09", "null"]
    assert len(store.paths("sales")) == 5 and len({p.rsplit("/", 1)[0] for p in store.paths("sales")}) == 1
    # The fourth date has no customer, so it adds nothing to that table.
    assert len(store.paths("customer")) == 4 and store.written_rows("sales") == 5
    for name in star.STAR_TABLE_NAMES:
        assert normalized(read_staging(store, name).collect()) == normalized(star.build(name, lines).collect())


def test_backfill_lays_lines_out_only_for_several_goes(spark):
    rows = [("CRM1", "INV00001", dt.date(2024, 1, 1) + dt.timedelta(d), "PRO001") for d in range(backfill.COMMITS_AT_ONCE)]
    lines = spark.createDataFrame(rows, "crm string, invoice_number string, order_date date, product_code string")
    lines = lines.select(*[F.col(f.name) if f.name in lines.columns else F.lit(None).cast(f.dataType).alias(f.name)
                           for f in TRANSACTION_LINES.schema])
    for days, laid_out in ((2, False), (1, True)):
        store = TableStore(spark, tempfile.mkdtemp(prefix="goes-"))
        assert backfill.backfill_by_day(store, lines, days)
        assert store.exists(backfill.BY_DATE) == laid_out
        assert normalized(read_staging(store, "sales").collect()) == normalized(star.fact_sales(lines).collect())


def test_two_incremental_runs_equal_one(spark, small):
    products, customers = read_catalogs(spark, small)
    requests = read_input(spark, small, "order_requests")
    existing = table_path(small, "transaction_lines")
    one = etl.EtlFolders(spark, tempfile.mkdtemp(prefix="etl1-"))
    etl.incremental_etl(spark, one, requests, customers, products, existing)
    two = etl.EtlFolders(spark, tempfile.mkdtemp(prefix="etl2-"))
    local = F.to_date(F.from_utc_timestamp("ordered_at", "Africa/Nairobi"))
    firsts = requests.groupBy("order_id").agg(F.min(local).alias("d"))
    early = requests.join(firsts.filter(F.col("d") < "2024-01-01"), "order_id", "left_semi")
    etl.incremental_etl(spark, two, early, customers, products, existing)
    etl.incremental_etl(spark, two, requests, customers, products, existing)
    again = etl.incremental_etl(spark, two, requests, customers, products, existing).collect()
    for spec in ("sales_fact", "customer_dimension", "invoice_dimension", "time_dimension"):
        assert normalized(one.warehouse.read(spec).collect()) == normalized(two.warehouse.read(spec).collect())
    assert len(again) == 7


def test_compaction_keeps_tables_and_replay_guard(spark, small):
    from dukaflow.plans.staging import compact_staging
    lines = read_input(spark, small, "transaction_lines")
    store = TableStore(spark, tempfile.mkdtemp(prefix="compact-"))
    backfill.backfill_by_day(store, lines, 120)
    before = {n: normalized(read_staging(store, n).collect()) for n in star.STAR_TABLE_NAMES}
    batches = store.committed_batches("backfill")
    compact_staging(store)
    assert all(len(store.paths(n)) == 1 for n in star.STAR_TABLE_NAMES)
    assert {n: normalized(read_staging(store, n).collect()) for n in star.STAR_TABLE_NAMES} == before
    assert store.append({"sales": lines.limit(0)}, min(batches), "backfill") is None


def test_upsert_latest_laws(spark, small):
    lines = read_input(spark, small, "transaction_lines")
    old = lines.filter(F.col("order_date") < "2024-01-01")
    new = lines.filter((F.col("order_date") >= "2024-01-01") | F.col("order_date").isNull())
    part_a, part_b = new.filter(F.col("order_date") < "2024-07-01"), new.filter(
        (F.col("order_date") >= "2024-07-01") | F.col("order_date").isNull())
    whole = normalized(star.dim_customer(lines).collect())
    results = []
    for order in ((new,), (new, new), (part_a, part_b), (part_b, part_a)):
        target = TableStore(spark, tempfile.mkdtemp(prefix="upsert-"))
        for batch in (old, *order):
            upsert.upsert_latest(target, batch)
        results.append(normalized(upsert.read_latest(target).collect()))
    assert all(r == whole for r in results)
    # One customer's lines rewrite one part.
    one = new.filter(F.col("crm") == new.filter("crm is not null").first().crm)
    assert upsert.upsert_latest(target, one) == 1 and upsert.upsert_latest(target, one.limit(0)) == 0
    assert normalized(upsert.read_latest(target).collect()) == whole
