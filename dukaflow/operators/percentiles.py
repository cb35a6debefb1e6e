"""Exact percentiles of groups of any size.

Sorting a group, or keeping its distinct values, takes memory that grows with its
rows.  Here a percentile is found digit by digit: values are counted by their leading
16 bits, the counts say which of those bits the wanted rank falls into, and only
values that begin so are counted by their next 16 bits.  Counting combines inside each
task, and no step sees more than 65,536 counts per percentile.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DIGIT_BITS = 16


def exact_percentiles(rows: DataFrame, group: str, value: str, percents: dict[str, int]) -> DataFrame:
    """Per group: for each name in ``percents``, the least value that this percentage of its values don't exceed.

    ``value`` is a long without nulls.  ``rows`` is read five times.  Groups are
    things like days, products or shops: one row for each is sent to every task.
    """
    counts = rows.groupBy(F.col(group).alias("g")).agg(F.count(F.lit(1)).alias("n"))
    wanted = F.array(*[F.struct(F.lit(name).alias("name"), F.lit(p).alias("p")) for name, p in percents.items()])
    # The rank of each percentile, rounded up, among the values that share the bits found so far.
    found = counts.select("g", "n", F.inline(wanted)).select(
        "g", "name", F.expr("(n * p + 99) div 100").alias("rank"), F.lit(None).cast("long").alias("prefix"))
    along = Window.partitionBy("g", "name").orderBy("digits")
    for shift in range(64 - DIGIT_BITS, -1, -DIGIT_BITS):
        some = rows.select(F.col(group).alias("g2"), F.shiftright(value, shift).alias("digits"))
        match = F.col("g").eqNullSafe(F.col("g2"))
        if shift + DIGIT_BITS < 64:
            match = match & (F.shiftright("digits", DIGIT_BITS) == F.col("prefix"))
        counted = some.join(F.broadcast(found), match).groupBy("g", "name", "rank", "digits").agg(F.count(F.lit(1)).alias("n"))
        upto = counted.withColumn("upto", F.sum("n").over(along)).filter("upto >= rank")
        first = upto.groupBy("g", "name").agg(F.min_by(F.struct("digits", F.expr("rank - (upto - n)").alias("rank")), "digits").alias("f"))
        found = first.select("g", "name", "f.rank", F.col("f.digits").alias("prefix"))
    return found.groupBy(F.col("g").alias(group)).agg(*[F.max(F.when(F.col("name") == n, F.col("prefix"))).alias(n) for n in percents])
