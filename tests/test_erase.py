"""Erasure of deleted customers from every stored table."""

from __future__ import annotations

import os

import pytest

from dukaflow.jobs import warehouse as jobs
from dukaflow.operators import changes
from dukaflow.sinks.store import TableStore
from tests.conftest import assert_same_rows


def test_erased_shipments_match_sql(spark, odd):
    assert_same_rows(jobs.erase_deleted_customers(spark, odd), jobs.ERASE_DELETED_CUSTOMERS_SQL, odd)


def _bytes(store: TableStore) -> bytes:
    """All data files of a store; the tests write them without compression."""
    files = [os.path.join(d, f) for d, _, names in os.walk(store.root.removeprefix("file:")) for f in names if f.endswith(".parquet")]
    return b"".join(open(f, "rb").read() for f in files)


@pytest.fixture
def uncompressed(spark):
    spark.conf.set("spark.sql.parquet.compression.codec", "uncompressed")
    yield
    spark.conf.unset("spark.sql.parquet.compression.codec")


def test_an_account_created_again_is_kept(spark):
    def event(crm: str, at: int, deleted: bool) -> tuple:
        return crm, at, 0, 0, at, deleted, None, None, None

    events = [event("A", 1, False), event("A", 2, True), event("B", 1, True), event("B", 2, False), event("C", 1, False)]
    schema = ("crm string, source_ts_ms long, source_lsn long, partition int, offset long, deleted boolean, "
              "customer_name string, location string, credit_limit decimal(18,2)")
    assert [r.crm for r in changes.deleted_accounts(spark.createDataFrame(events, schema)).collect()] == ["A"]
