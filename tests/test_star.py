"""The seven star tables against their SQL statements and the worked example."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from dukaflow.jobs import star as jobs
from dukaflow.operators import star
from dukaflow.schemas import TRANSACTION_LINES
from tests.conftest import assert_same_rows

CASES = [
    (jobs.fact_sales, jobs.FACT_SALES_SQL),
    (jobs.invoice_totals, jobs.INVOICE_TOTALS_SQL),
    (jobs.shipment_weights, jobs.SHIPMENT_WEIGHTS_SQL),
    (jobs.daily_product_units, jobs.DAILY_PRODUCT_UNITS_SQL),
    (jobs.dim_time, jobs.DIM_TIME_SQL),
    (jobs.dim_customer, jobs.DIM_CUSTOMER_SQL),
    (jobs.dim_product, jobs.DIM_PRODUCT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_star_tables_match_sql(spark, medium, job, sql):
    assert_same_rows(job(spark, medium), sql, medium)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_star_tables_match_sql_on_odd_rows(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), sql, odd)


CATALOG = {
    "TEA010": ("Green tea 250g", "0.25", "340.50"),
    "LMP003": ("Desk lamp", "1.75", "2999"),
    "NTB100": ("Notebook A5", "0.5", "120.25"),
}
CUSTOMERS = {"CRM017": ("Harbour Books", "250000"), "CRM230": ("Corner Cafe", "80000.50")}
# Invented lines: one product twice in an invoice, a Sunday in ISO week 53, a leap day, a customer who moves.
EXAMPLE = [
    ("INV00011", "CRM017", "Pier 4", dt.date(2021, 1, 3), 30600000000, "TEA010", 4),
    ("INV00011", "CRM017", "Pier 4", dt.date(2021, 1, 3), 30600000000, "TEA010", 6),
    ("INV00012", "CRM230", "Station", dt.date(2021, 1, 3), 61509000000, "LMP003", 1),
    ("INV00013", "CRM017", "Old town", dt.date(2024, 2, 29), 1000000, "NTB100", 8),
    ("INV00013", "CRM017", "Old town", dt.date(2024, 2, 29), 1000000, "LMP003", 2),
]


def example_lines(spark):
    rows = []
    for inv, crm, loc, day, t, code, q in EXAMPLE:
        name, weight, price = CATALOG[code]
        cname, limit = CUSTOMERS[crm]
        rows.append((cname, crm, Decimal(limit), loc, inv, day, t, name, code, q, Decimal(weight),
                     Decimal(weight) * q, Decimal(price), Decimal(price) * q))
    return spark.createDataFrame(rows, TRANSACTION_LINES.schema)


def test_worked_example(spark):
    lines = example_lines(spark)
    sales = {(r[0], r[2]): (r[3], r[4]) for r in star.fact_sales(lines).collect()}
    assert sales == {(11, "TEA010"): (3405.0, 2.5), (12, "LMP003"): (2999.0, 1.75),
                     (13, "NTB100"): (962.0, 4.0), (13, "LMP003"): (5998.0, 3.5)}
    inv = {r.invoice_number: r.total_amount for r in star.invoice_totals(lines).collect()}
    assert inv == {11: 3405.0, 12: 2999.0, 13: 6960.0}
    logistics = {(r.invoice_number, r.location): r.total_weight for r in star.shipment_weights(lines).collect()}
    assert logistics == {(11, "Pier 4"): 2.5, (12, "Station"): 1.75, (13, "Old town"): 7.5}
    units = {(r.product_code, r.order_date): r.total_quantity for r in star.daily_product_units(lines).collect()}
    assert units == {("TEA010", dt.date(2021, 1, 3)): 10, ("LMP003", dt.date(2021, 1, 3)): 1,
                     ("NTB100", dt.date(2024, 2, 29)): 8, ("LMP003", dt.date(2024, 2, 29)): 2}
    times = {r.order_date: (r.day, r.month, r.order_time, r.week, r.year) for r in star.dim_time(lines).collect()}
    assert times == {dt.date(2021, 1, 3): (3, 1, "17:05:09", 53, 2021),
                     dt.date(2024, 2, 29): (29, 2, "00:00:01", 9, 2024)}
    customers = {r.crm: (r.location, r.credit_limit) for r in star.dim_customer(lines).collect()}
    assert customers == {"CRM017": ("Old town", 250000.0), "CRM230": ("Station", 80000.5)}
    assert star.dim_product(lines).count() == 3


def test_merge_of_split_equals_whole(spark):
    lines = example_lines(spark)
    first, second = lines.limit(3), lines.subtract(lines.limit(3))
    for name in star.STAR_TABLE_NAMES:
        parts = star.contributions(first)[name].unionByName(star.contributions(second)[name])
        merged = star.finish(name, star.merge(name, parts.unionByName(parts) if name in
                                              ("time", "customer", "products") else parts))
        whole = star.build(name, lines)
        assert sorted(merged.collect()) == sorted(whole.collect()), name
