"""Demand forecasts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from dukaflow.jobs import reports
from dukaflow.operators.forecast import forecast_demand
from dukaflow.sources import read_input
from tests.conftest import assert_same_rows

LAST = dt.date(2024, 12, 31)
SCHEMA = "product_code string, order_date date, quantity int"


def _sale(product: str | None, days_before: int, units: int | None) -> tuple:
    return product, LAST - dt.timedelta(days_before), units


def test_forecasts_match_sql(spark, odd):
    assert_same_rows(reports.forecast_demand(spark, odd), reports.FORECAST_DEMAND_SQL, odd)


def test_periods_and_means(spark):
    rows = [_sale("a", 0, 13), _sale("a", 27, 26), _sale("a", 28, 39), _sale("a", 363, 130), _sale("a", 364, 1300),
            _sale("b", 28, -5), _sale("c", 3, None), _sale(None, 1, 9), ("a", None, 9)]
    got = {(r.product_code, (r.period_start - LAST).days): (r.units, r.forecast)
           for r in forecast_demand(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got["a", 1] == (None, (13 + 26 + 39 + 130) / 13)  # day 364 before the last is over a year before the period
    assert got["a", -27] == (39, (39 + 130 + 1300) / 13)
    assert got["a", -55] == (39, (130 + 1300) / 13)
    # More returns than sales give no negative demand; a product appears only after its first line.
    assert {k[1]: v for k, v in got.items() if k[0] == "b"} == {1: (None, 0.0), -27: (0, 0.0)}
    assert {k[1]: v for k, v in got.items() if k[0] == "c"} == {1: (None, 0.0)}
    assert len(got) == 7 + 2 + 1
    assert forecast_demand(spark.createDataFrame([], SCHEMA)).count() == 0


def test_later_lines_leave_a_forecast_alone(spark, small):
    lines = read_input(spark, small, "transaction_lines")
    start = forecast_demand(lines).agg(F.min("period_start")).first()[0]
    changed = lines.withColumn("quantity", F.when(F.col("order_date") >= start, 7).otherwise(F.col("quantity")))
    before, after = (forecast_demand(t).filter(F.col("period_start") == start).select("product_code", "forecast")
                     for t in (lines, changed))
    assert before.exceptAll(after).isEmpty() and after.exceptAll(before).isEmpty() and not before.isEmpty()
