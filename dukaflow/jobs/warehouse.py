"""Staging builds, warehouse publishing, merging, backfill and the incremental run."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dukaflow.jobs.changes import ACCOUNT_EVENTS
from dukaflow.jobs.orders import ENRICH_LINES_SQL
from dukaflow.jobs.sqlparts import ACCEPTED_LINES, INVOICE_KEY, KEYED_LINES, LINE_COLUMN_LIST
from dukaflow.jobs.star import (
    DAILY_PRODUCT_UNITS_SQL,
    DIM_CUSTOMER_SQL,
    DIM_PRODUCT_SQL,
    DIM_TIME_SQL,
    FACT_SALES_SQL,
    INVOICE_TOTALS_SQL,
    SHIPMENT_WEIGHTS_SQL,
)
from dukaflow.operators import changes, star
from dukaflow.plans import backfill, erase, etl, ingest, refresh, upsert
from dukaflow.plans import warehouse as plans
from dukaflow.plans.staging import build_staging, stage_batch, staging_counts
from dukaflow.plans.staging import compact_staging as compact
from dukaflow.schemas import LOGISTICS_DIMENSION, WAREHOUSE_TABLES
from dukaflow.session import new_run_dir
from dukaflow.sinks.store import TableStore
from dukaflow.sinks.warehouse import read_warehouse
from dukaflow.sources import TopicSource, read_catalogs, read_input, scan_parallel, topic_batch
from dukaflow.sources.tables import table_path
from dukaflow.streaming.envelopes import ACCOUNTS_TOPIC

# Lines dated before this day form the existing customer dimension that a batch is merged into.
UPSERT_SPLIT = dt.date(2024, 1, 1)

# Consecutive order dates merged per commit by the backfill job (the result does not depend on it).
BACKFILL_DAYS_PER_COMMIT = 31


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_input(spark, tables_dir, "transaction_lines")


def _stores(spark: SparkSession, job: str) -> tuple[TableStore, TableStore]:
    root = new_run_dir(spark, job)
    return TableStore(spark, f"{root}/staging"), TableStore(spark, f"{root}/warehouse")


def batch_star_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seven staging tables built from the whole transaction table; row count per table."""
    staging, _ = _stores(spark, "batch_star_schema")
    return plans.batch_star_schema(staging, _lines(spark, tables_dir))


def publish_star_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging built in batch, then all seven warehouse tables refreshed; rows written and rejected."""
    staging, warehouse = _stores(spark, "publish_star_schema")
    build_staging(staging, _lines(spark, tables_dir))
    return plans.publish_star_schema(staging, warehouse)


def publish_any_format(spark: SparkSession, tables_dir: str, staging_format: str = "orc",
                       warehouse_format: str = "json", staging_options: dict[str, str] | None = None,
                       warehouse_options: dict[str, str] | None = None) -> DataFrame:
    """The star schema published through stores of the chosen file formats; how filled each warehouse column is."""
    root = new_run_dir(spark, "publish_any_format")
    staging = TableStore(spark, f"{root}/staging", staging_format, staging_options)
    warehouse = TableStore(spark, f"{root}/warehouse", warehouse_format, warehouse_options)
    build_staging(staging, _lines(spark, tables_dir))
    plans.publish_star_schema(staging, warehouse)
    return plans.warehouse_fill(warehouse)


def publish_consistent_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All seven warehouse tables published as one snapshot; rows per table and the snapshot id."""
    staging, warehouse = _stores(spark, "publish_consistent_snapshot")
    build_staging(staging, _lines(spark, tables_dir))
    return plans.publish_consistent_snapshot(staging, warehouse)


def publish_invoice_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The warehouse invoice table after copying the staged invoices into it."""
    staging, warehouse = _stores(spark, "publish_invoice_table")
    build_staging(staging, _lines(spark, tables_dir), ("invoices",))
    table, _ = plans.publish_invoice_table(staging, warehouse)
    return table


def conform_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged sales conformed to the warehouse fact schema, each row marked valid or rejected."""
    staging, warehouse = _stores(spark, "conform_schema")
    build_staging(staging, _lines(spark, tables_dir), ("sales",))
    return plans.conform_sales(staging, warehouse)


def upsert_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer dimension of older lines merged with a batch of all later (or undated) lines."""
    store = TableStore(spark, new_run_dir(spark, "upsert_latest"))
    lines = _lines(spark, tables_dir)
    old = F.col("order_date") < F.lit(UPSERT_SPLIT)
    for batch in (lines.filter(old), lines.filter(~old | F.col("order_date").isNull())):
        upsert.upsert_latest(store, batch)
    return upsert.read_latest(store)


def star_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Agreement checks between the seven staging tables built from the transaction table."""
    staging, _ = _stores(spark, "star_consistency")
    lines = _lines(spark, tables_dir)
    build_staging(staging, lines)
    return plans.star_consistency(staging, lines)


def warehouse_shortfall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Why the warehouse holds less than the transaction table: lines and amounts per table and missing column."""
    return plans.warehouse_shortfall(_lines(spark, tables_dir))


def erase_deleted_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shipped weights after customers deleted at the source lost their identity in every stored table."""
    root = new_run_dir(spark, "erase_deleted_customers")
    source, staging, warehouse = (TableStore(spark, f"{root}/{name}") for name in ("source", "staging", "warehouse"))
    ingest.create_source_table(source, existing=table_path(tables_dir, "transaction_lines"))
    accounts = topic_batch(spark, TopicSource(topic=ACCOUNTS_TOPIC, path=table_path(tables_dir, "change_envelopes")))
    erase.erase_customers(source, staging, warehouse, changes.deleted_accounts(changes.account_events(accounts)))
    return read_warehouse(warehouse, LOGISTICS_DIMENSION.name)


def backfill_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging backfilled date by date; final row count per table."""
    staging, _ = _stores(spark, "backfill_by_day")
    backfill.backfill_by_day(staging, _lines(spark, tables_dir), BACKFILL_DAYS_PER_COMMIT)
    return staging_counts(staging)


# Consecutive order dates per commit when staging is first built in pieces and then compacted.
COMPACT_DAYS_PER_COMMIT = 92


def compact_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging built in many commits, then compacted to one version per table; row count per table."""
    staging, _ = _stores(spark, "compact_staging")
    backfill.backfill_by_day(staging, _lines(spark, tables_dir), COMPACT_DAYS_PER_COMMIT)
    compact(staging)
    return staging_counts(staging)


def incremental_etl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One incremental run over the order requests, after the existing transaction table."""
    products, customers = read_catalogs(spark, tables_dir)
    folders = etl.EtlFolders(spark, new_run_dir(spark, "incremental_etl"))
    return etl.incremental_etl(spark, folders, read_input(spark, tables_dir, "order_requests"), customers,
                               products, existing_lines=table_path(tables_dir, "transaction_lines"))


def refresh_changed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The warehouse of the transaction table brought up to date with the change topic's lines; rows written per table."""
    staging, warehouse = _stores(spark, "refresh_changed_rows")
    build_staging(staging, _lines(spark, tables_dir))
    refresh.refresh_changed_rows(staging, warehouse)
    accepted, _ = changes.decode_messages(scan_parallel(read_input(spark, tables_dir, "change_messages")))
    accepted = accepted.persist()
    try:
        stage_batch(staging, accepted, 0, "new lines")
        return refresh.refresh_changed_rows(staging, warehouse)
    finally:
        accepted.unpersist()


# ---------------------------------------------------------------- SQL

STAR_SQL = {
    "sales": FACT_SALES_SQL, "invoices": INVOICE_TOTALS_SQL, "logistics": SHIPMENT_WEIGHTS_SQL,
    "inventory_track": DAILY_PRODUCT_UNITS_SQL, "time": DIM_TIME_SQL, "customer": DIM_CUSTOMER_SQL,
    "products": DIM_PRODUCT_SQL,
}


def _counts_sql(source: str | None = None) -> str:
    parts = []
    for name in star.STAR_TABLE_NAMES:
        sql = STAR_SQL[name] if source is None else _over(STAR_SQL[name], source)
        parts.append(f"SELECT '{name}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM ({sql})")
    return "\nUNION ALL\n".join(parts)


def _over(sql: str, source: str) -> str:
    return sql.replace("FROM transaction_lines", f"FROM {source} AS transaction_lines")


def _publish_sql(source: str | None = None, rejected: bool = True) -> str:
    parts = []
    for name, spec in WAREHOUSE_TABLES.items():
        sql = STAR_SQL[name] if source is None else _over(STAR_SQL[name], source)
        ok = " AND ".join(f"{c} IS NOT NULL" for c in spec.required)
        cols = f"CAST(count(*) FILTER (WHERE {ok}) AS BIGINT) AS rows_written"
        if rejected:
            cols += f", CAST(count(*) FILTER (WHERE NOT ({ok})) AS BIGINT) AS rows_rejected"
        parts.append(f"SELECT '{spec.name}' AS table_name, {cols} FROM ({sql})")
    return "\nUNION ALL\n".join(parts)


def _fill_sql() -> str:
    parts = []
    for name, spec in WAREHOUSE_TABLES.items():
        ok = " AND ".join(f"{c} IS NOT NULL" for c in spec.required)
        for c in spec.columns:
            parts.append(f"SELECT '{spec.name}' AS table_name, '{c}' AS column_name, count({c}) AS filled, "
                         f"count(DISTINCT {c}) AS distinct_values FROM ({STAR_SQL[name]}) WHERE {ok}")
    return "\nUNION ALL\n".join(parts)


# The transaction table together with the lines of the change topic.
_WITH_NEW_LINES = (f"(SELECT {LINE_COLUMN_LIST} FROM transaction_lines UNION ALL SELECT "
                   f"{LINE_COLUMN_LIST.replace('invoice_number', 'CAST(invoice_number AS VARCHAR)')} FROM {ACCEPTED_LINES})")


def _refresh_sql() -> str:
    parts = []
    for name, spec in WAREHOUSE_TABLES.items():
        valid = " AND ".join(f"{c} IS NOT NULL" for c in spec.required)
        before, after = (f"(SELECT * FROM ({sql}) WHERE {valid})" for sql in (STAR_SQL[name], _over(STAR_SQL[name], _WITH_NEW_LINES)))
        key = spec.key[0]
        differ = " OR ".join(f"a.{c} IS DISTINCT FROM b.{c}" for c in spec.columns if c not in spec.key)
        both = f"a.{key} IS NOT NULL AND b.{key} IS NOT NULL"
        cases = {"inserted": f"b.{key} IS NULL", "updated": f"{both} AND ({differ})", "deleted": f"a.{key} IS NULL",
                 "unchanged": f"{both} AND NOT ({differ})"}
        parts.append(f"SELECT '{spec.name}' AS table_name, "
                     + ", ".join(f"CAST(count(*) FILTER (WHERE {c}) AS BIGINT) AS {n}" for n, c in cases.items())
                     + f" FROM {before} b FULL JOIN {after} a ON " + " AND ".join(f"a.{k} = b.{k}" for k in spec.key))
    return "\nUNION ALL\n".join(parts)


REFRESH_CHANGED_ROWS_SQL = _refresh_sql()


def _shortfall_sql() -> str:
    sources = {"total_amount": "total_price", "total_weight": "total_weight", "total_quantity": "quantity"}
    parts = []
    for name, table in star.STAR_TABLES.items():
        if table.kind == "sum":
            spec = WAREHOUSE_TABLES[name]
            inner = {"invoice_number": "inv_key"}
            group = ", ".join(inner.get(k, k) for k in table.key)
            values = {c: f"sum({sources[c]}) OVER (PARTITION BY {group})" if c in sources else inner.get(c, c) for c in spec.required}
            failed = " ".join(f"WHEN {v} IS NULL THEN '{c}'" for c, v in values.items())
            parts.append(f"SELECT '{spec.name}' AS table_name, f AS failed_column, CAST(count(*) AS BIGINT) AS lines, "
                         f"CAST(sum(total_price) AS DOUBLE) AS amount "
                         f"FROM (SELECT total_price, CASE {failed} END AS f FROM {KEYED_LINES}) GROUP BY ALL")
    return "\nUNION ALL\n".join(parts)


WAREHOUSE_SHORTFALL_SQL = _shortfall_sql()
PUBLISH_ANY_FORMAT_SQL = _fill_sql()
BATCH_STAR_SCHEMA_SQL = _counts_sql()
BACKFILL_BY_DAY_SQL = BATCH_STAR_SCHEMA_SQL
COMPACT_STAGING_SQL = BATCH_STAR_SCHEMA_SQL
PUBLISH_STAR_SCHEMA_SQL = _publish_sql()

PUBLISH_INVOICE_TABLE_SQL = f"""
SELECT invoice_number, crm, order_date, total_amount, payment_received, balance FROM ({INVOICE_TOTALS_SQL})
WHERE invoice_number IS NOT NULL AND crm IS NOT NULL AND order_date IS NOT NULL AND total_amount IS NOT NULL
"""

CONFORM_SCHEMA_SQL = f"""
SELECT invoice_number, order_date, product_code, total_amount, total_weight,
       CASE WHEN f IS NULL THEN 'valid' ELSE 'rejected' END AS status, f AS failed_column
FROM (SELECT *, CASE WHEN invoice_number IS NULL THEN 'invoice_number' WHEN order_date IS NULL THEN 'order_date'
                     WHEN product_code IS NULL THEN 'product_code' WHEN total_amount IS NULL THEN 'total_amount'
                     WHEN total_weight IS NULL THEN 'total_weight' END AS f
      FROM ({FACT_SALES_SQL}))
"""

UPSERT_LATEST_SQL = DIM_CUSTOMER_SQL

STAR_CONSISTENCY_SQL = f"""
WITH k AS {KEYED_LINES},
s AS (SELECT inv_key AS invoice_number, order_date, product_code, sum(total_price) AS amt,
             sum(total_weight) AS wt FROM k GROUP BY 1, 2, 3),
i AS (SELECT inv_key AS invoice_number, order_date, crm, sum(total_price) AS amt FROM k GROUP BY 1, 2, 3),
l AS (SELECT inv_key AS invoice_number, crm, location, sum(total_weight) AS wt FROM k GROUP BY 1, 2, 3),
u AS (SELECT product_code, order_date, sum(quantity) AS q FROM k GROUP BY 1, 2),
sa AS (SELECT 1 AS one, invoice_number, order_date, sum(amt) AS a FROM s GROUP BY 2, 3),
ia AS (SELECT 1 AS one, invoice_number, order_date, sum(amt) AS a FROM i GROUP BY 2, 3),
sw AS (SELECT 1 AS one, invoice_number, sum(wt) AS w FROM s GROUP BY 2),
lw AS (SELECT 1 AS one, invoice_number, sum(wt) AS w FROM l GROUP BY 2),
uq AS (SELECT 1 AS one, product_code, order_date, sum(q) AS q FROM u GROUP BY 2, 3),
kq AS (SELECT 1 AS one, product_code, order_date, sum(quantity) AS q FROM k GROUP BY 2, 3)
SELECT 'amount sales vs invoices' AS check_name, CAST(count(*) AS BIGINT) AS violations
FROM sa FULL JOIN ia ON sa.invoice_number IS NOT DISTINCT FROM ia.invoice_number
                    AND sa.order_date IS NOT DISTINCT FROM ia.order_date
WHERE sa.one IS NULL OR ia.one IS NULL OR sa.a IS DISTINCT FROM ia.a
UNION ALL
SELECT 'weight sales vs logistics', CAST(count(*) AS BIGINT)
FROM sw FULL JOIN lw ON sw.invoice_number IS NOT DISTINCT FROM lw.invoice_number
WHERE sw.one IS NULL OR lw.one IS NULL OR sw.w IS DISTINCT FROM lw.w
UNION ALL
SELECT 'units vs lines', CAST(count(*) AS BIGINT)
FROM uq FULL JOIN kq ON uq.product_code IS NOT DISTINCT FROM kq.product_code
                    AND uq.order_date IS NOT DISTINCT FROM kq.order_date
WHERE uq.one IS NULL OR kq.one IS NULL OR uq.q IS DISTINCT FROM kq.q
UNION ALL
SELECT 'fact without product', CAST(count(*) AS BIGINT) FROM s
WHERE NOT EXISTS (SELECT 1 FROM k WHERE k.product_code = s.product_code)
UNION ALL
SELECT 'fact without date', CAST(count(*) AS BIGINT) FROM s
WHERE NOT EXISTS (SELECT 1 FROM k WHERE k.order_date = s.order_date)
UNION ALL
SELECT 'invoice without customer', CAST(count(*) AS BIGINT) FROM i
WHERE NOT EXISTS (SELECT 1 FROM k WHERE k.crm = i.crm)
"""

_KEY = INVOICE_KEY.format(c="invoice_number")
_LOCAL = "(timezone('UTC', ordered_at) + INTERVAL 3 HOUR)"

# Lines an intake run appends: kept enriched request lines, numbered after the existing invoices.
_INGEST_SQL = f"""
WITH e AS (SELECT * FROM ({ENRICH_LINES_SQL}) WHERE quantity IS NOT NULL AND ordered_at IS NOT NULL),
     o AS (SELECT order_id, CAST(min(timezone('UTC', ordered_at)) + INTERVAL 3 HOUR AS DATE) AS d
           FROM e GROUP BY 1),
     b AS (SELECT coalesce(max({_KEY}), 0) AS base FROM transaction_lines),
     n AS (SELECT order_id, base + row_number() OVER (ORDER BY d ASC NULLS LAST, order_id) AS num FROM o, b)
SELECT {{ids}}customer_name, crm, credit_limit, location, printf('INV%05d', num) AS invoice_number,
       CAST({_LOCAL} AS DATE) AS order_date,
       epoch_us({_LOCAL}) - epoch_us(CAST(CAST({_LOCAL} AS DATE) AS TIMESTAMP)) AS order_time,
       product_name, product_code, quantity, weight, total_weight, price, total_price
FROM e JOIN n USING (order_id)
"""
INGEST_ORDERS_SQL = _INGEST_SQL.format(ids="")
# With all requests in one micro-batch, orders are numbered as in one intake run.
STREAM_ORDER_INTAKE_SQL = _INGEST_SQL.format(ids="order_id, line_no, ")

_ALL_LINES = ("(SELECT customer_name, crm, credit_limit, location, invoice_number, order_date, order_time, "
              "product_name, product_code, quantity, weight, total_weight, price, total_price "
              f"FROM transaction_lines UNION ALL ({INGEST_ORDERS_SQL}))")

INCREMENTAL_ETL_SQL = _publish_sql(_ALL_LINES, rejected=False)

# The transaction table after one intake run: its old rows plus the appended lines.
APPEND_TRANSACTIONS_SQL = f"SELECT * FROM {_ALL_LINES}"

_IDENTITY = ", ".join(f"CASE WHEN e.crm IS NULL THEN l.{c} ELSE 'ERASED' END AS {c}" for c in ("crm", "location"))

ERASE_DELETED_CUSTOMERS_SQL = f"""
SELECT * FROM (
  SELECT {INVOICE_KEY.format(c="invoice_number")} AS invoice_number, crm, location, CAST(sum(total_weight) AS DOUBLE) AS total_weight
  FROM (SELECT l.invoice_number, {_IDENTITY}, l.total_weight FROM transaction_lines l
        LEFT JOIN (SELECT crm FROM {ACCOUNT_EVENTS} WHERE rn = 1 AND op = 'd') e ON l.crm = e.crm)
  GROUP BY 1, 2, 3)
WHERE invoice_number IS NOT NULL AND crm IS NOT NULL AND location IS NOT NULL AND total_weight IS NOT NULL
"""
