"""Stock levels from counted moves and sold units."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dukaflow.functions import is_json_object, local_date
from dukaflow.operators.changes import decode_json

MOVE_JSON_SCHEMA = T.StructType([T.StructField("product_code", T.StringType()), T.StructField("qty_delta", T.IntegerType())])


def stock_moves(messages: DataFrame) -> DataFrame:
    """Units moved per product and the shop's day on which the broker took the message.

    Messages without a product or a whole number of units are left out.
    """
    text, move = F.col("value").cast("string"), F.col("move")
    decoded = messages.filter(is_json_object(text)).select(
        local_date("timestamp").alias("day"), decode_json(text, MOVE_JSON_SCHEMA).alias("move"))
    return (decoded.select(move["product_code"].alias("product_code"), "day", move["qty_delta"].alias("qty_delta"))
            .dropna(subset=["product_code", "qty_delta"])
            .groupBy("product_code", "day").agg(F.sum("qty_delta").alias("moved")))


def stock_levels(moved: DataFrame, sold: DataFrame) -> DataFrame:
    """Per product and day with a move or a sale: units moved and sold, and the level at the end of the day.

    ``moved`` and ``sold`` have product_code, day and a column of their own name; both
    may hold a day more than once.  A level starts from 0 and may be negative.
    """
    both = (moved.withColumn("sold", F.lit(0).cast("long"))
            .unionByName(sold.withColumn("moved", F.lit(0).cast("long"))))
    daily = both.groupBy("product_code", "day").agg(F.sum("moved").alias("moved"), F.sum("sold").alias("sold"))
    # One row per day is left, so even the most frequent product has a short history.
    so_far = Window.partitionBy("product_code").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("level", F.sum(F.col("moved") - F.col("sold")).over(so_far))
