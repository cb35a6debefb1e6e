"""Sales reports, invoice numbering checks and sketches over the transaction table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dukaflow.jobs.sqlparts import INVOICE_KEY, KEYED_LINES, latest_rows
from dukaflow.operators import forecast, reports, sequences, sketches
from dukaflow.functions import invoice_key
from dukaflow.session import work_root
from dukaflow.sources import read_input


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_input(spark, tables_dir, "transaction_lines")


def invoice_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct invoice labels and the greatest invoice key: the base for numbering."""
    return reports.invoice_count(_lines(spark, tables_dir))


def invoice_key_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every invoice label with the integer invoice number the outputs use."""
    return reports.invoice_keys(_lines(spark, tables_dir))


def invoice_label_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every invoice key with its canonical 'INV' label."""
    return reports.invoice_labels(_lines(spark, tables_dir))


def invoice_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of invoice numbers missing between the least and greatest key."""
    lines = _lines(spark, tables_dir)
    # The distinct keys feed every level of the pairing: compute them once and keep
    # them in the shared checkpoint folder.
    work_root(spark)
    keys = lines.select(invoice_key("invoice_number").alias("k")).filter(F.col("k").isNotNull()).distinct()
    return sequences.gaps(keys.checkpoint(), "k")


def customer_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivery locations and credit limits of every customer over time."""
    return reports.customer_history(_lines(spark, tables_dir))


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products sold on the same invoices, with their lift."""
    return reports.products_bought_together(_lines(spark, tables_dir))


def invoice_number_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice keys shared by several customers or by dates more than a day apart."""
    return reports.invoice_number_collisions(_lines(spark, tables_dir))


def daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.daily_revenue(_lines(spark, tables_dir))


def forecast_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units expected per product in the coming four weeks, and forecasts of past weeks beside what was sold."""
    return forecast.forecast_demand(_lines(spark, tables_dir))


def weekly_product_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.weekly_product_units(_lines(spark, tables_dir))


def top_products_by_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_products_by_amount(_lines(spark, tables_dir), k=10)


def top_customers_by_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_customers_by_amount(_lines(spark, tables_dir), k=10)


def monthly_sales_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.monthly_sales_by_location(_lines(spark, tables_dir))


def customer_invoice_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.customer_invoice_summary(_lines(spark, tables_dir))


def customer_daily_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.customer_daily_amounts(_lines(spark, tables_dir))


def sales_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.sales_by_product(_lines(spark, tables_dir))


def customer_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.customer_moves(_lines(spark, tables_dir))


def invoice_date_splits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.invoice_date_splits(_lines(spark, tables_dir))


def approx_invoice_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_invoice_count(_lines(spark, tables_dir))


def approx_customers_per_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_customers_per_product(_lines(spark, tables_dir))


def approx_daily_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_daily_customers(_lines(spark, tables_dir))


def invoice_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.invoice_amount_quantiles(_lines(spark, tables_dir))


def approx_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_top_products(_lines(spark, tables_dir))


_KEY = INVOICE_KEY.format(c="invoice_number")

INVOICE_COUNT_SQL = f"""
SELECT CAST(count(DISTINCT invoice_number) AS BIGINT) AS invoice_count,
       CAST(coalesce(max({_KEY}), 0) AS BIGINT) AS max_invoice_key
FROM transaction_lines
"""

INVOICE_KEY_SQL = f"""
SELECT invoice_number, {_KEY} AS invoice_key
FROM (SELECT DISTINCT invoice_number FROM transaction_lines WHERE invoice_number IS NOT NULL)
"""

INVOICE_LABEL_SQL = f"""
SELECT k AS invoice_key, printf('INV%05d', k) AS invoice_label
FROM (SELECT DISTINCT {_KEY} AS k FROM transaction_lines) WHERE k IS NOT NULL
"""

INVOICE_GAPS_SQL = f"""
WITH k AS (SELECT DISTINCT {_KEY} AS v FROM transaction_lines),
     p AS (SELECT v, lag(v) OVER (ORDER BY v) AS prev FROM k WHERE v IS NOT NULL)
SELECT prev + 1 AS first_missing, v - 1 AS last_missing, v - prev - 1 AS missing
FROM p WHERE v - prev > 1
"""

INVOICE_NUMBER_COLLISIONS_SQL = f"""
SELECT k AS invoice_number, CAST(count(DISTINCT crm) AS BIGINT) AS customers, min(order_date) AS first_date,
       max(order_date) AS last_date, CAST(count(*) AS BIGINT) AS lines
FROM (SELECT {_KEY} AS k, crm, order_date FROM transaction_lines) WHERE k IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT crm) > 1 OR max(order_date) - min(order_date) > 1
"""

DAILY_REVENUE_SQL = f"""
SELECT order_date, CAST(sum(total_price) AS DOUBLE) AS amount,
       CAST(count(DISTINCT {_KEY}) AS BIGINT) AS invoices, CAST(count(*) AS BIGINT) AS lines
FROM transaction_lines WHERE order_date IS NOT NULL GROUP BY 1
"""

WEEKLY_PRODUCT_UNITS_SQL = """
SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(weekofyear(order_date) AS INTEGER) AS week,
       product_code, CAST(sum(quantity) AS BIGINT) AS units
FROM transaction_lines WHERE order_date IS NOT NULL AND product_code IS NOT NULL GROUP BY 1, 2, 3
"""

TOP_PRODUCTS_BY_AMOUNT_SQL = """
SELECT CAST(rk AS INTEGER) AS rank, product_code, CAST(a AS DOUBLE) AS amount
FROM (SELECT product_code, a, row_number() OVER (ORDER BY a DESC, product_code ASC) AS rk
      FROM (SELECT product_code, sum(total_price) AS a FROM transaction_lines
            WHERE product_code IS NOT NULL GROUP BY 1) WHERE a IS NOT NULL)
WHERE rk <= 10
"""

TOP_CUSTOMERS_BY_AMOUNT_SQL = f"""
SELECT CAST(rk AS INTEGER) AS rank, crm, CAST(a AS DOUBLE) AS amount, invoices
FROM (SELECT crm, a, invoices, row_number() OVER (ORDER BY a DESC, crm ASC) AS rk
      FROM (SELECT crm, sum(total_price) AS a, CAST(count(DISTINCT {_KEY}) AS BIGINT) AS invoices
            FROM transaction_lines WHERE crm IS NOT NULL GROUP BY 1) WHERE a IS NOT NULL)
WHERE rk <= 10
"""

MONTHLY_SALES_BY_LOCATION_SQL = """
SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month, location,
       CAST(sum(total_price) AS DOUBLE) AS amount, CAST(sum(total_weight) AS DOUBLE) AS weight,
       CAST(count(*) AS BIGINT) AS lines
FROM transaction_lines WHERE order_date IS NOT NULL GROUP BY 1, 2, 3
"""

CUSTOMER_INVOICE_SUMMARY_SQL = f"""
SELECT crm, CAST(count(DISTINCT {_KEY}) AS BIGINT) AS invoices, CAST(count(*) AS BIGINT) AS lines,
       CAST(sum(total_price) AS DOUBLE) AS amount, min(order_date) AS first_date, max(order_date) AS last_date
FROM transaction_lines WHERE crm IS NOT NULL GROUP BY 1
"""

CUSTOMER_DAILY_AMOUNTS_SQL = """
SELECT crm, order_date, CAST(sum(total_price) AS DOUBLE) AS amount, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(count(*) AS BIGINT) AS lines
FROM transaction_lines WHERE crm IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2
"""

SALES_BY_PRODUCT_SQL = f"""
SELECT s.product_code, d.product_name, s.amount, s.weight, s.units
FROM (SELECT product_code, CAST(sum(total_price) AS DOUBLE) AS amount,
             CAST(sum(total_weight) AS DOUBLE) AS weight, CAST(sum(quantity) AS BIGINT) AS units
      FROM transaction_lines WHERE product_code IS NOT NULL GROUP BY 1) s
JOIN (SELECT product_code, product_name FROM {latest_rows("product_code", "product_name, weight")}
      WHERE rn = 1) d USING (product_code)
"""

CUSTOMER_MOVES_SQL = f"""
WITH loc AS (SELECT crm, location, min(order_date) AS first_date FROM transaction_lines
             WHERE crm IS NOT NULL GROUP BY 1, 2),
     cnt AS (SELECT crm, count(*) AS locations FROM loc WHERE location IS NOT NULL GROUP BY 1
             HAVING count(*) >= 2),
     lat AS (SELECT crm, location AS latest_location
             FROM {latest_rows("crm", "customer_name, credit_limit, location")} WHERE rn = 1)
SELECT cnt.crm, CAST(cnt.locations AS BIGINT) AS locations, lat.latest_location,
       loc.first_date AS first_date_of_latest
FROM cnt JOIN lat ON lat.crm = cnt.crm
LEFT JOIN loc ON loc.crm = cnt.crm AND loc.location = lat.latest_location
"""

INVOICE_DATE_SPLITS_SQL = f"""
SELECT k AS invoice_number, min(order_date) AS first_date, max(order_date) AS last_date,
       CAST(count(DISTINCT order_date) AS BIGINT) AS dates, CAST(count(*) AS BIGINT) AS lines
FROM (SELECT {_KEY} AS k, order_date FROM transaction_lines)
WHERE k IS NOT NULL AND order_date IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT order_date) >= 2
"""

CUSTOMER_HISTORY_SQL = f"""
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY crm, order_date ORDER BY t_in DESC NULLS LAST, inv_key DESC NULLS LAST,
         customer_name DESC NULLS LAST, credit_limit DESC NULLS LAST, location DESC NULLS LAST) AS rn
  FROM {KEYED_LINES} WHERE crm IS NOT NULL AND order_date IS NOT NULL),
days AS (
  SELECT *, row_number() OVER w = 1 OR location IS DISTINCT FROM lag(location) OVER w
         OR credit_limit IS DISTINCT FROM lag(credit_limit) OVER w AS starts
  FROM ranked WHERE rn = 1 WINDOW w AS (PARTITION BY crm ORDER BY order_date))
SELECT crm, order_date AS valid_from,
       CAST(lead(order_date) OVER (PARTITION BY crm ORDER BY order_date) - 1 AS DATE) AS valid_to,
       location, CAST(credit_limit AS DOUBLE) AS credit_limit
FROM days WHERE starts
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH held AS (SELECT DISTINCT inv_key, product_code FROM {KEYED_LINES}
              WHERE inv_key IS NOT NULL AND product_code IS NOT NULL),
sold AS (SELECT product_code, count(*) AS n FROM held GROUP BY 1),
pairs AS (SELECT a.product_code AS product_a, b.product_code AS product_b, count(*) AS invoices
          FROM held a JOIN held b ON a.inv_key = b.inv_key AND a.product_code < b.product_code GROUP BY 1, 2)
SELECT product_a, product_b, invoices,
       CAST(invoices AS DOUBLE) * (SELECT count(DISTINCT inv_key) FROM held) / (CAST(x.n AS DOUBLE) * y.n) AS lift
FROM pairs JOIN sold x ON x.product_code = product_a JOIN sold y ON y.product_code = product_b
"""

FORECAST_DEMAND_SQL = """
WITH t AS (SELECT product_code, order_date, quantity, max(order_date) OVER () AS last FROM transaction_lines
           WHERE product_code IS NOT NULL AND order_date IS NOT NULL),
     p AS (SELECT DISTINCT last + 1 - 28 * CAST(n AS INTEGER) AS period_start, n FROM t, range(7) r(n))
SELECT product_code, period_start,
       CASE WHEN n > 0 THEN CAST(coalesce(sum(quantity) FILTER (order_date >= period_start AND order_date < period_start + 28), 0) AS BIGINT)
       END AS units,
       greatest(coalesce(sum(quantity) FILTER (order_date < period_start AND order_date >= period_start - 364), 0) / 13, 0) AS forecast
FROM t, p GROUP BY product_code, period_start, n HAVING min(order_date) < period_start
"""
