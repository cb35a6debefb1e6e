"""Agreement checks on small tables built here."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from dukaflow.operators import quality, star
from dukaflow.schemas import DECODED_LINE_FIELDS

DAY = dt.date(2024, 5, 1)
SCHEMA = ", ".join(f"{n} {t.simpleString()}" for n, t in DECODED_LINE_FIELDS)


def _line(**values):
    return tuple(values.get(n) for n, _ in DECODED_LINE_FIELDS)


@pytest.fixture(scope="module")
def built(spark):
    lines = spark.createDataFrame([
        _line(crm="A", invoice_number=1, order_date=DAY, product_code="P", quantity=2, total_price=Decimal(3), total_weight=Decimal(1)),
        _line(crm="A", order_date=DAY, product_code="P", quantity=1, total_price=Decimal(5), total_weight=Decimal(1)),
        _line(crm=None, invoice_number=2, order_date=None, product_code=None)], SCHEMA)
    return lines, star.contributions(lines)


def _violations(staged, lines) -> list[int]:
    return [r.violations for r in quality.star_consistency(staged, lines).collect()]


def test_null_keys_match_and_lack_dimension_rows(built):
    lines, staged = built
    assert _violations(staged, lines) == [0, 0, 0, 1, 1, 1]


def test_keys_on_one_side_count_once_also_with_null_sums(built):
    lines, staged = built
    # Invoice 2 has no amount and no weight: its key is missing on one side all the same.
    fewer = {n: staged[n].filter("invoice_number is null or invoice_number <> 2") for n in ("invoices", "logistics")}
    fewer["inventory_track"] = staged["inventory_track"].filter("product_code is not null")
    assert _violations({**staged, **fewer}, lines) == [1, 1, 1, 1, 1, 0]


def test_different_sums_count(built):
    lines, staged = built
    changed = staged["sales"].selectExpr("invoice_number", "order_date", "product_code",
                                         "if(invoice_number is null, 1, total_amount) as total_amount", "total_weight")
    assert _violations({**staged, "sales": changed}, lines)[:3] == [1, 0, 0]
