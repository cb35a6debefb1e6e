"""Change records and envelopes: SQL comparisons, round trips and edge cases."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from dukaflow.jobs import changes as jobs
from dukaflow.jobs import operators
from dukaflow.operators import changes
from dukaflow.schemas import CHANGE_MESSAGES, TRANSACTION_LINES, TRANSACTIONS_TOPIC
from dukaflow.sources import read_input
from tests.conftest import assert_same_rows, duck_rows

CASES = [
    (jobs.decode_messages, jobs.DECODE_MESSAGES_SQL),
    (jobs.decode_date_time, jobs.DECODE_DATE_TIME_SQL),
    (jobs.late_arrivals, jobs.LATE_ARRIVALS_SQL),
    (jobs.op_report, jobs.OP_REPORT_SQL),
    (jobs.route_tables, jobs.ROUTE_TABLES_SQL),
    (jobs.mirror_customer_accounts_batch, jobs.MIRROR_CUSTOMER_ACCOUNTS_SQL),
    (operators.flatten_record, operators.FLATTEN_RECORD_SQL),
    (operators.message_text, operators.MESSAGE_TEXT_SQL),
    (operators.decode_date, operators.DECODE_DATE_SQL),
    (operators.decode_time, operators.DECODE_TIME_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_change_queries_match_sql(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), sql, odd)


def test_unwrap_changes_matches_envelopes(spark, odd):
    got = {(r.partition, r.offset): (r.op, r.source_table, json.loads(r.after_json) if r.after_json else None)
           for r in jobs.unwrap_changes(spark, odd).collect()}
    want = {}
    for p, o, v in duck_rows('SELECT "partition", "offset", decode(value) FROM change_envelopes', odd):
        try:
            env = json.loads(v) if v is not None else None
        except ValueError:
            continue
        if isinstance(env, dict) and env.get("op") in ("c", "r", "u"):
            want[(p, o)] = (env["op"], (env.get("source") or {}).get("table"), env.get("after"))
    assert got.keys() == want.keys()
    for k, (op, table, after) in want.items():
        g = got[k]
        assert (g[0], g[1]) == (op, table)
        assert g[2] == after or json.loads(json.dumps(after), parse_float=Decimal) == \
            json.loads(json.dumps(g[2]), parse_float=Decimal)


def test_change_records_round_trip(spark, odd):
    lines = read_input(spark, odd, "transaction_lines")
    records = changes.change_records(lines)
    assert records.count() == lines.count()
    topic = records.select(F.col("key"), F.col("value").cast("binary").alias("value"),
                           F.lit(TRANSACTIONS_TOPIC).alias("topic"))
    parsed = topic.select(F.from_json(F.col("value").cast("string"), changes.LINE_JSON_SCHEMA).alias("r"))
    back = parsed.select(*[changes.decode_date(F.col("r")[c]).alias(c) if c == "order_date"
                           else F.col("r")[c].alias(c) for c in changes.LINE_COLUMNS])
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, lines.collect()), key=repr)


def _messages(spark, values):
    rows = [(None, None if v is None else v.encode(), TRANSACTIONS_TOPIC, 0, i, dt.datetime(2024, 1, 1), 0)
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, CHANGE_MESSAGES.schema)


def test_decoding_edge_cases(spark):
    # Invented messages covering each way a message can fail or be read.
    base = {"customer_name": "A", "crm": "CRM1", "invoice_number": "INV123456", "order_date": 19702,
            "order_time": 0, "product_code": "P1", "quantity": 2, "price": 16777217.00, "total_price": 1.5}
    values = [
        json.dumps(base),
        json.dumps({**base, "invoice_number": 12, "order_number": "x", "quantity": "3"}),
        json.dumps({**base, "invoice_number": "zzz"}),
        json.dumps({**base, "crm": None}),
        json.dumps({**base, "order_date": 24856, "order_time": 86399999999}),
        json.dumps({**base, "product_code": None}),
        '{"crm": "CRM1", "cr', "", "   ", "[1, 2]", None,
    ]
    decoded = {r.offset: r for r in changes.decode_lines(_messages(spark, values)).collect()}
    assert decoded[0].reason is None and decoded[0].invoice_number == 123456
    assert decoded[0].order_date == dt.date(2023, 12, 11) and decoded[0].price == Decimal("16777217.00")
    assert decoded[1].invoice_number == 12 and decoded[1].quantity is None and decoded[1].reason is None
    assert decoded[2].reason == "bad invoice number"
    assert decoded[3].reason == "missing crm"
    assert decoded[4].order_date == dt.date(2038, 1, 20)
    assert decoded[5].reason == "missing product_code"
    assert [decoded[i].reason for i in (6, 7, 8, 9, 10)] == [
        "not a JSON object", "empty value", "empty value", "not a JSON object", "null value"]
    times = {r.offset: r.order_time for r in changes.decode_date_time(_messages(spark, values)).collect()}
    assert times[0] == "00:00:00" and times[4] == "23:59:59"


def test_lines_read_alike_however_they_are_written(spark, capsys):
    # Invented lines: as they are captured from the table, and with the same fields in another order.
    line = dict(zip(changes.LINE_COLUMNS, ("A \"é\"", "CRM1", Decimal("1.50"), None, "INV00012", dt.date(2024, 1, 2), 5,
                                           "P\\n", "PRO001", 2, Decimal("0.500"), Decimal("1.000"), Decimal("3.00"), Decimal("6.00"))))
    record = changes.change_records(spark.createDataFrame([tuple(line.values())], TRANSACTION_LINES.schema)).first().value
    fields = record[1:-1].split(",")
    mistyped = record.replace('"quantity":2', '"quantity":"2"').replace('"INV00012"', "12").replace("1.50", '"1.50"')
    texts = [record, "{" + ", ".join(fields[::-1]) + "}", mistyped, record + " 1"]
    decoded = changes.decode_lines(_messages(spark, texts))
    rows = {r.offset: r for r in decoded.collect()}
    want = line | {"invoice_number": 12}
    assert [{c: rows[i][c] for c in want} for i in (0, 1)] == [want, want]
    assert {c: rows[2][c] for c in want} == want | {"quantity": None, "credit_limit": None}
    assert [rows[i].reason for i in range(4)] == [None, None, None, "not a JSON object"]
    decoded.explain(True)
    assert "to_json" in capsys.readouterr().out  # whole lines are compared before single fields


def test_decode_date_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = spark.range(1).select(changes.decode_date(F.lit(19702)).alias("d")).collect()[0]
        assert row.d == dt.date(2023, 12, 11)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
