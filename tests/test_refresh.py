"""The warehouse after refreshes that write only what changed."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from dukaflow.plans import refresh
from dukaflow.plans.staging import build_staging, compact_staging, stage_batch
from dukaflow.schemas import CUSTOMER_DIMENSION, DECODED_LINE_FIELDS
from dukaflow.session import new_run_dir
from dukaflow.sinks.store import TableStore

SCHEMA = ", ".join(f"{n} {t.simpleString()}" for n, t in DECODED_LINE_FIELDS)


def _line(invoice: int | None, crm: str, day: int, price: int | None, name: str | None = "Ann") -> tuple:
    """A made-up line of one product."""
    p = None if price is None else Decimal(price)
    return (name, crm, Decimal(5), "N", invoice, dt.date(2024, 1, day), 7, "p", "P", 1, Decimal(1), Decimal(1), p, p)


OLD = [_line(1, "A", 1, 10), _line(2, "B", 1, 20), _line(3, "C", 2, None), _line(None, "C", 2, 5)]
# Invoice 1 grows, invoice 3 becomes valid, invoice 4 is new; the newest line of B has no name, so B is rejected.
NEW = [_line(1, "A", 1, 1), _line(3, "C", 2, 7), _line(4, "B", 3, 9, None), _line(None, "C", 2, 5)]


@pytest.fixture
def stores(spark):
    root = new_run_dir(spark, "test-refresh")
    staging, warehouse = TableStore(spark, f"{root}/staging"), TableStore(spark, f"{root}/warehouse")
    build_staging(staging, spark.createDataFrame(OLD, SCHEMA))
    return staging, warehouse


def _report(df) -> dict[str, tuple]:
    return {r.table_name: tuple(r)[1:] for r in df.collect()}


def _files(store: TableStore) -> int:
    return sum(f.endswith(".parquet") for _, _, files in os.walk(store.root.removeprefix("file:")) for f in files)


def test_refresh_repeated_after_a_stop(spark, stores, monkeypatch):
    staging, warehouse = stores
    refresh.refresh_changed_rows(staging, warehouse)
    new = spark.createDataFrame(NEW, SCHEMA)
    stage_batch(staging, new, 0, "new")

    def stopped(*args, **kwargs):
        raise RuntimeError("stopped before the commit")

    monkeypatch.setattr(TableStore, "_commit", stopped)
    with pytest.raises(RuntimeError):
        refresh.refresh_changed_rows(staging, warehouse)
    monkeypatch.undo()
    assert stage_batch(staging, new, 0, "new") is None
    assert _report(refresh.refresh_changed_rows(staging, warehouse))["sales_fact"] == (2, 1, 0, 1)
    assert {r.crm for r in refresh.read_refreshed(warehouse, CUSTOMER_DIMENSION).collect()} == {"A", "C"}
