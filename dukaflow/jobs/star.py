"""The seven star-schema tables over the whole transaction table, one query each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dukaflow.jobs.sqlparts import HMS, INVOICE_KEY, TIME_IN_RANGE, latest_rows
from dukaflow.operators import star
from dukaflow.sources import read_input


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_input(spark, tables_dir, "transaction_lines")


def fact_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales fact: amount and weight per invoice, product and order date."""
    return star.fact_sales(_lines(spark, tables_dir))


def invoice_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice table: amount per invoice, order date and customer."""
    return star.invoice_totals(_lines(spark, tables_dir))


def shipment_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logistics table: shipped weight per invoice, customer and location."""
    return star.shipment_weights(_lines(spark, tables_dir))


def daily_product_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inventory tracking table: units sold per product and order date."""
    return star.daily_product_units(_lines(spark, tables_dir))


def dim_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time dimension: latest time of day per date and its calendar parts."""
    return star.dim_time(_lines(spark, tables_dir))


def dim_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer dimension: latest attributes per customer id."""
    return star.dim_customer(_lines(spark, tables_dir))


def dim_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product dimension: latest name and unit weight per product code."""
    return star.dim_product(_lines(spark, tables_dir))


_KEY = INVOICE_KEY.format(c="invoice_number")

FACT_SALES_SQL = f"""
SELECT {_KEY} AS invoice_number, order_date, product_code,
       CAST(SUM(total_price) AS DOUBLE) AS total_amount,
       CAST(SUM(total_weight) AS DOUBLE) AS total_weight
FROM transaction_lines GROUP BY 1, 2, 3
"""

INVOICE_TOTALS_SQL = f"""
SELECT {_KEY} AS invoice_number, crm, order_date,
       CAST(SUM(total_price) AS DOUBLE) AS total_amount,
       CAST(NULL AS DOUBLE) AS payment_received, CAST(NULL AS DOUBLE) AS balance
FROM transaction_lines GROUP BY 1, 2, 3
"""

SHIPMENT_WEIGHTS_SQL = f"""
SELECT {_KEY} AS invoice_number, crm, location, CAST(SUM(total_weight) AS DOUBLE) AS total_weight
FROM transaction_lines GROUP BY 1, 2, 3
"""

DAILY_PRODUCT_UNITS_SQL = """
SELECT product_code, order_date, CAST(SUM(quantity) AS BIGINT) AS total_quantity
FROM transaction_lines GROUP BY 1, 2
"""

DIM_TIME_SQL = f"""
SELECT order_date, CAST(day(order_date) AS INTEGER) AS day, CAST(month(order_date) AS INTEGER) AS month,
       {HMS.format(c="t")} AS order_time,
       CAST(weekofyear(order_date) AS INTEGER) AS week, CAST(year(order_date) AS INTEGER) AS year
FROM (SELECT order_date, MAX({TIME_IN_RANGE.format(c="order_time")}) AS t
      FROM transaction_lines WHERE order_date IS NOT NULL GROUP BY 1)
"""

DIM_CUSTOMER_SQL = f"""
SELECT crm, CAST(credit_limit AS DOUBLE) AS credit_limit, customer_name, location
FROM {latest_rows("crm", "customer_name, credit_limit, location")} WHERE rn = 1
"""

DIM_PRODUCT_SQL = f"""
SELECT product_code, product_name, CAST(weight AS DOUBLE) AS weight
FROM {latest_rows("product_code", "product_name, weight")} WHERE rn = 1
"""
