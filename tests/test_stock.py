"""Stock levels from moves and sales."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from dukaflow.jobs import streams
from dukaflow.operators.stock import stock_levels, stock_moves
from dukaflow.session import new_run_dir
from dukaflow.sinks.store import TableStore
from dukaflow.sources import TopicSource, read_input
from dukaflow.streaming import stock
from tests.conftest import assert_same_rows, normalized

DAY = dt.date(2024, 1, 1)


def test_levels_match_sql(spark, odd):
    assert_same_rows(streams.track_stock(spark, odd), streams.TRACK_STOCK_SQL, odd)


def test_only_whole_numbers_of_a_product_are_moves(spark):
    # Made-up messages; the second half is damaged on purpose.
    values = ['{"product_code":"a","qty_delta":5}', '{"qty_delta":-7,"product_code":"a","by":"x"}', '{"product_code":" a","qty_delta":0}',
              '{"product_code":"a","qty_delta":5.0}', '{"product_code":"a","qty_delta":1e1}', '{"product_code":"a","qty_delta":"5"}',
              '{"product_code":"a","qty_delta":2147483648}', '{"product_code":7,"qty_delta":5}', '{"product_code":"a"}',
              '{"product_code":"a","qty_delta":5', '[{"product_code":"a","qty_delta":5}]', "", None]
    late = dt.datetime(2023, 12, 31, 21, tzinfo=dt.timezone.utc)  # midnight at the shop
    messages = spark.createDataFrame([(None if v is None else v.encode(), late) for v in values], "value binary, timestamp timestamp")
    assert {tuple(r) for r in stock_moves(messages).collect()} == {("a", DAY, -2), (" a", DAY, 0)}


def test_a_late_sale_lowers_all_later_levels(spark):
    def days(*units: int | None) -> list[tuple]:
        return [("a", DAY + dt.timedelta(i), n) for i, n in enumerate(units) if n is not None]

    moved = spark.createDataFrame(days(10, None, None, 4), "product_code string, day date, moved long")
    for sold, levels in ((days(None, 3, None, 2), [10, 7, 9]), (days(None, 3, None, 2) + days(12), [-2, -5, -3])):
        got = stock_levels(moved, spark.createDataFrame(sold, "product_code string, day date, sold long")).orderBy("day")
        assert [r.level for r in got.collect()] == levels


def test_levels_do_not_depend_on_split_or_restart(spark, small):
    root = new_run_dir(spark, "test-stock")
    messages = read_input(spark, small, "change_messages")
    store = TableStore(spark, f"{root}/store")

    def run(part: int | None) -> None:
        if part is not None:
            messages.filter(F.pmod("offset", F.lit(3)) == part).coalesce(1).write.mode("append").parquet(f"{root}/topic")
        store.refresh()
        moves, sales = (TopicSource(topic=t, path=f"{root}/topic", max_per_trigger=1) for t in (stock.MOVES_TOPIC, TopicSource().topic))
        stock.track_stock(spark, moves, sales, store, f"{root}/checkpoint")

    for part in (2, 0, 1, None):
        run(part)
    assert normalized(stock.stock_levels(store).collect()) == normalized(streams.track_stock(spark, small).collect())
