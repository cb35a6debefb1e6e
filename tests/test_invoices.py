"""Invoice documents, credit decisions and the warehouse shortfall."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from dukaflow.jobs import warehouse
from dukaflow.operators import invoices
from dukaflow.schemas import TRANSACTION_LINES
from dukaflow.sources import read_input
from tests.conftest import assert_same_rows

NAMES = TRANSACTION_LINES.columns


def _line(**values) -> tuple:
    return tuple(values.get(n) for n in NAMES)


def test_shortfall_matches_sql_and_adds_up(spark, odd):
    got = warehouse.warehouse_shortfall(spark, odd)
    assert_same_rows(got, warehouse.WAREHOUSE_SHORTFALL_SQL, odd)
    total = read_input(spark, odd, "transaction_lines").count()
    assert {r[1] for r in got.groupBy("table_name").sum("lines").collect()} == {total}


def test_an_invoice_over_two_dates_is_one_document(spark):
    first, second = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    rows = [_line(invoice_number="INV00007", crm="A", order_date=first, product_code="Q", customer_name="old", total_price=Decimal(2)),
            _line(invoice_number=" inv7", crm="A", order_date=second, product_code="P", customer_name=None, location="N", quantity=1),
            _line(invoice_number="7", crm="A", order_date=first, product_code=None, total_price=Decimal("0.5")),
            _line(invoice_number="7", crm=None, order_date=None), _line(invoice_number="pending", crm="A")]
    got = {r.crm: r for r in invoices.invoice_documents(spark.createDataFrame(rows, TRANSACTION_LINES.schema)).collect()}
    assert set(got) == {"A", None}
    assert (got["A"].invoice_label, got["A"].invoice_date, got["A"].total_amount) == ("INV00007", first, 2.5)
    assert (got["A"].customer_name, got["A"].location) == (None, "N")
    assert [entry.product_code for entry in got["A"].lines] == [None, "P", "Q"]
    assert got[None].total_amount is None and len(got[None].lines) == 1


def test_refused_orders_use_up_no_credit(spark):
    def at(minute: int) -> dt.datetime:
        return dt.datetime(2024, 1, 1, 0, minute, tzinfo=dt.timezone.utc)

    limit = Decimal(10)
    rows = [(1, "A", 1, at(0), Decimal(4), limit), (1, "A", 1, at(9), Decimal(2), limit),  # together 6, placed at 0
            (2, "A", 1, at(1), Decimal(5), limit), (3, "A", 1, at(2), Decimal(4), limit),  # 5 is too much, 4 still fits
            (4, "A", 1, at(2), Decimal("0.01"), limit), (5, "A", None, at(3), Decimal(1), limit), (6, "A", 1, at(4), None, limit),
            (7, "B", 1, at(0), Decimal(99), None), (8, "C", 1, at(0), Decimal(1), Decimal(-1))]
    schema = "order_id long, crm string, quantity int, ordered_at timestamp, total_price decimal(18,2), credit_limit decimal(18,2)"
    got = invoices.check_order_credit(spark.createDataFrame(rows, schema).repartition(4)).collect()
    assert {r.order_id: (r.open_amount, r.accepted) for r in got} == {
        1: (0, True), 2: (6, False), 3: (6, True), 4: (10, False), 6: (10, True), 7: (0, None), 8: (0, False)}
