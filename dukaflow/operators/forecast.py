"""Demand forecasts for restocking, with forecasts of past periods to judge them by."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PERIOD_DAYS = 28
# Periods of one year; a forecast is their mean.
YEAR = 13
PAST_PERIODS = 6


def forecast_demand(lines: DataFrame) -> DataFrame:
    """Units expected per product in the coming four weeks, and in each of the last six periods of four weeks.

    A forecast is the product's mean over the year before the period, so it only
    uses what was known when the period began.  ``units`` are those really sold, null
    for the coming period.  Products appear from the first period after their first line.
    """
    dated = lines.filter("product_code is not null and order_date is not null")
    last = dated.agg(F.max("order_date").alias("last")).scalar()
    # Periods are counted back from the latest one, which is 0; the coming one is -1.
    aged = dated.select("product_code", "quantity", last.alias("last"),
                        F.floor(F.date_diff(last, "order_date") / PERIOD_DAYS).alias("age"))
    sold = [F.coalesce(F.sum(F.when(F.col("age") == age, F.col("quantity"))), F.lit(0)) for age in range(PAST_PERIODS + YEAR)]
    products = aged.groupBy("product_code").agg(F.max("age").alias("oldest"), F.max("last").alias("last"),
                                                F.array(*sold).alias("sold"))
    periods = products.select("*", F.explode(F.sequence(F.lit(-1), F.lit(PAST_PERIODS - 1))).alias("period"))
    year = F.slice("sold", F.col("period") + 2, YEAR)
    mean = F.aggregate(year, F.lit(0).cast("long"), lambda total, units: total + units) / YEAR
    return periods.filter("oldest > period").select(
        "product_code", F.date_sub("last", (F.col("period") + 1) * PERIOD_DAYS - 1).alias("period_start"),
        F.when(F.col("period") >= 0, F.get("sold", F.col("period"))).alias("units"),
        F.greatest(mean, F.lit(0.0)).alias("forecast"))
