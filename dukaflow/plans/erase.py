"""Erasure of customers: their identity goes from every stored table, their sales stay."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dukaflow.operators import star
from dukaflow.plans.ingest import ORDER_LINES, TRANSACTIONS
from dukaflow.plans.repair import REMOVED
from dukaflow.plans.staging import read_staging
from dukaflow.schemas import TRANSACTION_LINES, WAREHOUSE_TABLES
from dukaflow.sinks.store import TableStore
from dukaflow.sinks.warehouse import publish_tables

# What stands in place of a customer's identity; the warehouse takes no nulls here.
BLANK = {"crm": "ERASED", "customer_name": "ERASED", "location": "ERASED", "credit_limit": 0}


def _blank(lines: DataFrame, column: str) -> Column:
    return F.lit(BLANK[column]).cast(lines.schema[column].dataType)


def without_identity(lines: DataFrame, erased: DataFrame) -> DataFrame:
    """``lines`` with the identity of the customers in ``erased`` (distinct ``crm``) blanked; all else stays."""
    marked = lines.join(erased.select(F.col("crm").alias("_erased")), F.col("crm") == F.col("_erased"), "left")
    return marked.select(*[F.when(F.col("_erased").isNotNull(), _blank(lines, c)).otherwise(F.col(c)).alias(c) if c in BLANK
                           else F.col(c) for c in lines.columns])


def _to_erase(lines: DataFrame, erased: DataFrame) -> bool:
    """Whether any line still tells who an erased customer was."""
    blank = [F.col(c).eqNullSafe(_blank(lines, c)) for c in BLANK]
    return not lines.join(erased, "crm", "left_semi").filter(~(blank[0] & blank[1] & blank[2] & blank[3])).isEmpty()


def erase_customers(source: TableStore, staging: TableStore, warehouse: TableStore, erased: DataFrame) -> list[str]:
    """Blank the customers in ``erased`` in the source tables, staging and warehouse.

    Only tables that name customers are written again, and those that don't exist
    yet.  The source comes last: after a stop at any point its lines still show
    what is to be erased, and the next run does it.  Older versions are then
    removed as far as this run's stores wrote them.  The folders returned are of
    earlier runs or were linked; they may still name erased customers, and whoever
    runs the stores has to remove them.
    """
    erased = erased.select("crm").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        lines = source.read(TRANSACTIONS, TRANSACTION_LINES.schema)
        tables = {TRANSACTIONS: lines} | {n: source.read(n) for n in (ORDER_LINES, REMOVED) if source.exists(n)}
        tables = {n: df for n, df in tables.items() if _to_erase(df, erased)}
        named = {n for n, t in star.STAR_TABLES.items() if TRANSACTIONS in tables and not BLANK.keys().isdisjoint(t.key + t.values)}
        stage = [n for n in WAREHOUSE_TABLES if n in named or not staging.exists(n)]
        publish = [n for n in WAREHOUSE_TABLES if n in stage or not warehouse.exists(WAREHOUSE_TABLES[n].name)]
        if stage:
            kept = tuple(n for n in stage if n not in named)
            staging.replace(star.contributions(lines, kept) | star.contributions(
                without_identity(lines, erased), tuple(n for n in stage if n in named)), note="erase")
        if publish:
            publish_tables(warehouse, {n: read_staging(staging, n) for n in publish})
        if tables:
            source.replace({n: without_identity(df, erased) for n, df in tables.items()}, note="erase")
    finally:
        erased.unpersist()
    return [folder for store in (source, staging, warehouse) for folder in store.remove_outdated()]
