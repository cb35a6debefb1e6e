"""Repair of a transaction table that holds lines more than once."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dukaflow.operators.changes import LINE_COLUMNS
from dukaflow.operators.quality import counted_lines
from dukaflow.operators.star import keyed_lines
from dukaflow.plans.ingest import TRANSACTIONS
from dukaflow.plans.staging import build_staging
from dukaflow.sinks.store import TableStore

REMOVED = "removed_lines"


def overstated_sales(counted: DataFrame) -> DataFrame:
    """Sales rows that copies had inflated: right totals, lines removed and the amount they had added.

    ``counted`` has each distinct line once, with the number of its ``copies``.
    """
    more = F.col("copies") - 1
    sales = keyed_lines(counted).groupBy("invoice_number", "order_date", "product_code").agg(
        F.sum("total_price").cast("double").alias("total_amount"), F.sum("total_weight").cast("double").alias("total_weight"),
        F.sum(more).alias("removed_lines"),
        F.sum(F.when(more > 0, F.col("total_price") * more.cast("decimal(18,0)"))).cast("double").alias("excess_amount"))
    return sales.filter("removed_lines > 0")


def repair_double_inserts(source: TableStore, staging: TableStore, lines: DataFrame) -> DataFrame:
    """Write the transaction table with one of each group of equal lines, and staging from it; the sales that were overstated.

    The lines taken out are kept in their own table, with the number of copies
    removed.  Lines are equal if all their columns are; nulls equal nulls.
    """
    counted = counted_lines(lines).persist(StorageLevel.DISK_ONLY)
    try:
        removed = counted.filter("copies > 1").withColumn("copies", F.col("copies") - 1)
        source.replace({TRANSACTIONS: counted.select(*LINE_COLUMNS), REMOVED: removed}, note="repair")
        build_staging(staging, source.read(TRANSACTIONS))
        staging.replace({"overstated_sales": overstated_sales(counted)}, note="repair")
    finally:
        counted.unpersist()
    return staging.read("overstated_sales")
