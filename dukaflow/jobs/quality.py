"""Data-quality queries: rule checks, copies, price drift and catalog completeness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dukaflow.jobs.sqlparts import INVOICE_KEY
from dukaflow.operators import quality
from dukaflow.operators.changes import LINE_COLUMNS
from dukaflow.plans import repair
from dukaflow.session import new_run_dir
from dukaflow.sinks.store import TableStore
from dukaflow.sources import read_catalogs, read_input


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_input(spark, tables_dir, "transaction_lines")


def validate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failing lines per rule; the failing lines themselves go to a quarantine table."""
    lines = _lines(spark, tables_dir)
    store = TableStore(spark, new_run_dir(spark, "validate_lines"))
    store.replace({"line_quarantine": quality.line_failures(lines)})
    return quality.validate_lines(lines)


def duplicate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_lines(_lines(spark, tables_dir))


def repair_double_inserts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The transaction table without its repeated lines, staging rebuilt from it; the sales that had been overstated."""
    root = new_run_dir(spark, "repair_double_inserts")
    return repair.repair_double_inserts(TableStore(spark, f"{root}/source"), TableStore(spark, f"{root}/staging"),
                                        _lines(spark, tables_dir))


def price_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    products, _ = read_catalogs(spark, tables_dir)
    return quality.price_mismatches(_lines(spark, tables_dir), products)


def catalog_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    products, customers = read_catalogs(spark, tables_dir)
    return quality.catalog_scan(products, customers)


_KEY = INVOICE_KEY.format(c="invoice_number")

_RULE_SQL = [
    ("crm missing", "crm IS NULL OR regexp_matches(crm, '^\\s*$')"),
    ("invoice unreadable", f"{_KEY} IS NULL"),
    ("date missing", "order_date IS NULL"),
    ("time out of range", "order_time IS NULL OR order_time < 0 OR order_time >= 86400000000"),
    ("product missing", "product_code IS NULL"),
    ("quantity not positive", "quantity IS NULL OR quantity < 1"),
    ("amount mismatch", "quantity IS NOT NULL AND price IS NOT NULL AND total_price IS NOT NULL "
                        "AND total_price <> quantity * price"),
]

VALIDATE_LINES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS rule, CAST(count(*) FILTER (WHERE {cond}) AS BIGINT) AS failing FROM transaction_lines"
    for name, cond in _RULE_SQL)

DUPLICATE_LINES_SQL = f"""
SELECT invoice_number, order_date, order_time, product_code, quantity, CAST(count(*) AS BIGINT) AS copies
FROM transaction_lines GROUP BY {", ".join(LINE_COLUMNS)} HAVING count(*) > 1
"""

REPAIR_DOUBLE_INSERTS_SQL = f"""
SELECT k AS invoice_number, order_date, product_code, CAST(sum(total_price) AS DOUBLE) AS total_amount,
       CAST(sum(total_weight) AS DOUBLE) AS total_weight, CAST(sum(copies - 1) AS BIGINT) AS removed_lines,
       CAST(sum(total_price * (copies - 1)) FILTER (WHERE copies > 1) AS DOUBLE) AS excess_amount
FROM (SELECT {", ".join(LINE_COLUMNS)}, {_KEY} AS k, CAST(count(*) AS INTEGER) AS copies
      FROM transaction_lines GROUP BY ALL)
GROUP BY 1, 2, 3 HAVING sum(copies - 1) > 0
"""

PRICE_MISMATCHES_SQL = """
SELECT l.product_code, l.invoice_number, l.order_date, l.price, p.price AS catalog_price,
       l.weight, p.weight AS catalog_weight
FROM transaction_lines l JOIN product_catalog p ON l.product_code = p.product_code
WHERE coalesce(l.price <> p.price, false) OR coalesce(l.weight <> p.weight, false)
   OR coalesce(l.total_price <> l.quantity * l.price, false)
   OR coalesce(l.total_weight <> l.quantity * l.weight, false)
"""

CATALOG_SCAN_SQL = """
SELECT 'products' AS catalog, CAST(count(*) AS BIGINT) AS entries,
       CAST(count(*) FILTER (WHERE product_code IS NULL OR product_name IS NULL OR weight IS NULL
                             OR price IS NULL) AS BIGINT) AS incomplete,
       CAST((SELECT count(*) FROM (SELECT product_code FROM product_catalog GROUP BY 1 HAVING count(*) > 1))
            AS BIGINT) AS duplicate_keys
FROM product_catalog
UNION ALL
SELECT 'customers', CAST(count(*) AS BIGINT),
       CAST(count(*) FILTER (WHERE crm IS NULL OR customer_name IS NULL OR location IS NULL
                             OR credit_limit IS NULL) AS BIGINT),
       CAST((SELECT count(*) FROM (SELECT crm FROM customer_catalog GROUP BY 1 HAVING count(*) > 1)) AS BIGINT)
FROM customer_catalog
"""
