"""Column functions on rows built here, including edge values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from dukaflow import functions as fn


def test_invoice_label_round_trip(spark):
    keys = [0, 1, 42, 99999, 100000, 123456, 2**62]
    df = spark.createDataFrame([(k,) for k in keys], "k long")
    rows = df.select("k", fn.invoice_label("k").alias("label")).select(
        "k", "label", fn.invoice_key("label").alias("back")).collect()
    assert {r.k: r.label for r in rows}[42] == "INV00042"
    assert {r.k: r.label for r in rows}[123456] == "INV123456"
    assert all(r.back == r.k for r in rows)


def test_invoice_key_edge_labels(spark):
    labels = ["INV00042", " inv00042 ", "00042", "Inv7", "INV-??", "N/A", "", "pending", "INVINV1",
              "INV 12", "99999999999999999999", None]
    got = [r.k for r in spark.createDataFrame([(x,) for x in labels], "x string")
           .select(fn.invoice_key("x").alias("k")).collect()]
    assert got == [42, 42, 42, 7, None, None, None, None, None, None, None, None]


def test_time_of_day_edges(spark):
    values = [0, 59_999_999, 86_399_999_999, 86_400_000_000, -1, None]
    got = [r.t for r in spark.createDataFrame([(v,) for v in values], "v long")
           .select(fn.decode_time("v").alias("t")).collect()]
    assert got == ["00:00:00", "00:00:59", "23:59:59", None, None, None]


def test_line_totals_are_exact(spark):
    row = spark.createDataFrame([(3, Decimal("16777217.01"), Decimal("0.333"))],
                                "q int, p decimal(18,2), w decimal(18,3)").select(
        fn.line_amount("q", "p").alias("a"), fn.line_weight("q", "w").alias("w")).collect()[0]
    assert row.a == Decimal("50331651.03") and row.w == Decimal("0.999")


def test_local_date_and_time(spark):
    instants = [dt.datetime(2023, 12, 31, 21, 30, tzinfo=dt.timezone.utc),
                dt.datetime(2024, 6, 30, 20, 59, 59, 999999, tzinfo=dt.timezone.utc)]
    rows = spark.createDataFrame([(i,) for i in instants], "t timestamp").select(
        fn.local_date("t").alias("d"), fn.local_time("t").alias("m")).collect()
    assert (rows[0].d, rows[0].m) == (dt.date(2024, 1, 1), 1_800_000_000)
    assert (rows[1].d, rows[1].m) == (dt.date(2024, 6, 30), 86_399_999_999)


def test_totals_too_large_for_their_column(spark):
    rows = spark.createDataFrame([(2_000_000_000, Decimal("9999999999.99"), Decimal("1.50")), (2, Decimal("3.00"), Decimal("6.00"))],
                                 "quantity int, price decimal(18,2), total decimal(18,2)")
    got = rows.select(fn.line_amount("quantity", "price").alias("a"),
                      (F.col("total") == fn.exact_product("quantity", "price")).alias("same")).collect()
    assert [tuple(r) for r in got] == [(None, False), (Decimal("6.00"), True)]


def test_only_a_lone_json_object_counts(spark):
    # Deliberately broken messages, made up for this test.
    objects = ['{}', ' {"a": [1, {"b": null}]}\n', '{"a": "]"}']
    others = ['{"a":1},0]', '{"a":1}]', '{"a":1}],[0', '{"a":1} x', '{"a":1}{"b":2}', '{"a":1', '[{"a":1}]', '1', '"{}"', '', ' ', 'null', None]
    got = spark.createDataFrame([(x,) for x in objects + others], "x string").select(fn.is_json_object("x").alias("o")).collect()
    assert [r.o for r in got] == [True] * len(objects) + [False] * len(others)
