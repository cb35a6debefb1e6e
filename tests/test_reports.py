"""Reports and quality checks against their SQL statements; sketches against exact counts."""

from __future__ import annotations

import pytest

from dukaflow.jobs import quality, reports
from tests.conftest import assert_same_rows, duck_rows

CASES = [
    (reports.invoice_count, reports.INVOICE_COUNT_SQL),
    (reports.invoice_key_map, reports.INVOICE_KEY_SQL),
    (reports.invoice_label_map, reports.INVOICE_LABEL_SQL),
    (reports.invoice_gaps, reports.INVOICE_GAPS_SQL),
    (reports.daily_revenue, reports.DAILY_REVENUE_SQL),
    (reports.weekly_product_units, reports.WEEKLY_PRODUCT_UNITS_SQL),
    (reports.top_products_by_amount, reports.TOP_PRODUCTS_BY_AMOUNT_SQL),
    (reports.top_customers_by_amount, reports.TOP_CUSTOMERS_BY_AMOUNT_SQL),
    (reports.monthly_sales_by_location, reports.MONTHLY_SALES_BY_LOCATION_SQL),
    (reports.customer_invoice_summary, reports.CUSTOMER_INVOICE_SUMMARY_SQL),
    (reports.customer_daily_amounts, reports.CUSTOMER_DAILY_AMOUNTS_SQL),
    (reports.sales_by_product, reports.SALES_BY_PRODUCT_SQL),
    (reports.customer_moves, reports.CUSTOMER_MOVES_SQL),
    (reports.customer_history, reports.CUSTOMER_HISTORY_SQL),
    (reports.products_bought_together, reports.PRODUCTS_BOUGHT_TOGETHER_SQL),
    (reports.invoice_date_splits, reports.INVOICE_DATE_SPLITS_SQL),
    (reports.invoice_number_collisions, reports.INVOICE_NUMBER_COLLISIONS_SQL),
    (quality.validate_lines, quality.VALIDATE_LINES_SQL),
    (quality.duplicate_lines, quality.DUPLICATE_LINES_SQL),
    (quality.price_mismatches, quality.PRICE_MISMATCHES_SQL),
    (quality.catalog_scan, quality.CATALOG_SCAN_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_reports_match_sql(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), sql, odd)


@pytest.mark.parametrize("job,sql", CASES[:4], ids=[c[0].__name__ for c in CASES[:4]])
def test_invoice_queries_match_sql_medium(spark, medium, job, sql):
    assert_same_rows(job(spark, medium), sql, medium)


def test_invoice_count_sketch(spark, medium):
    est = reports.approx_invoice_count(spark, medium).collect()[0].invoices
    exact = duck_rows(f"SELECT count(DISTINCT {reports._KEY}) FROM transaction_lines", medium)[0][0]
    assert abs(est - exact) <= 0.02 * exact


@pytest.mark.parametrize("job,group", [(reports.approx_customers_per_product, "product_code"),
                                       (reports.approx_daily_customers, "order_date")])
def test_grouped_customer_sketches(spark, odd, job, group):
    got = {r[0]: r[1] for r in job(spark, odd).collect()}
    exact = dict(duck_rows(f"SELECT {group}, count(DISTINCT crm) FROM transaction_lines "
                           f"WHERE {group} IS NOT NULL GROUP BY 1", odd))
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n, k


def test_invoice_amount_quantiles(spark, odd):
    amounts = sorted(r[0] for r in duck_rows(
        f"SELECT sum(total_price) FROM transaction_lines WHERE {reports._KEY} IS NOT NULL "
        f"GROUP BY {reports._KEY} HAVING sum(total_price) IS NOT NULL", odd))
    n = len(amounts)
    for row in reports.invoice_amount_quantiles(spark, odd).collect():
        ranks = [i + 1 for i, a in enumerate(amounts) if float(a) == row.amount]
        assert ranks and min(abs(r - row.p * n) for r in ranks) <= 0.01 * n, row


def test_top_products_sketch(spark, odd):
    got = {r.product_code: r.lines for r in reports.approx_top_products(spark, odd).collect()}
    counts = dict(duck_rows("SELECT product_code, count(*) FROM transaction_lines "
                            "WHERE product_code IS NOT NULL GROUP BY 1", odd))
    n = sum(counts.values())
    for code, c in counts.items():
        if c >= 0.01 * n:
            assert code in got
        if c < 0.005 * n:
            assert code not in got
    for code, est in got.items():
        assert abs(est - counts[code]) <= 0.001 * n


def test_invoice_number_collisions_on_built_rows(spark):
    import datetime as dt

    from dukaflow.operators import reports as ops
    from dukaflow.schemas import TRANSACTION_LINES
    from tests.test_star import example_lines

    base = example_lines(spark).collect()
    d = dt.date(2024, 2, 1)
    # Invented reuse: INV00011 again for another customer, INV00013 also four weeks earlier, junk labels.
    extra = [base[0].asDict() | {"crm": "CRM009"}, base[4].asDict() | {"order_date": d},
             base[1].asDict() | {"invoice_number": "N/A", "crm": "CRM010"}, base[2].asDict() | {"crm": None}]
    rows = [r.asDict() for r in base] + extra
    lines = spark.createDataFrame([tuple(r[c] for c in TRANSACTION_LINES.columns) for r in rows],
                                  TRANSACTION_LINES.schema)
    got = {r.invoice_number: (r.customers, r.first_date, r.last_date, r.lines)
           for r in ops.invoice_number_collisions(lines).collect()}
    assert got == {11: (2, dt.date(2021, 1, 3), dt.date(2021, 1, 3), 3),
                   13: (1, dt.date(2024, 2, 1), dt.date(2024, 2, 29), 3)}
