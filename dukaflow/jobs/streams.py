"""Streaming queries over the change topics, each run until the available input is processed.

Every job gets a fresh folder with its checkpoint and output store, streams
the whole topic from the earliest offset, and returns what it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dukaflow.jobs.sqlparts import (
    ACCEPTED_LINES,
    DECODED_MESSAGES,
    HMS,
    LINE_COLUMN_LIST,
    decoded_line_columns,
    json_integer,
    json_object_or_null,
    json_text,
)
from dukaflow.jobs.star import (
    DAILY_PRODUCT_UNITS_SQL,
    DIM_CUSTOMER_SQL,
    DIM_PRODUCT_SQL,
    DIM_TIME_SQL,
    FACT_SALES_SQL,
    INVOICE_TOTALS_SQL,
    SHIPMENT_WEIGHTS_SQL,
)
from dukaflow.operators import star
from dukaflow.plans.staging import REJECTED, read_staging, staging_counts, staging_scan
from dukaflow.session import new_run_dir
from dukaflow.sinks.store import TableStore
from dukaflow.sources import TopicSource
from dukaflow.sources.tables import table_path
from dukaflow.streaming import envelopes, late, running, stock
from dukaflow.streaming.capture import TOPIC_TABLE, capture_transactions as capture
from dukaflow.streaming.staging import stream_raw, stream_star_schema as stage_stream


def _run(spark: SparkSession, job: str) -> tuple[TableStore, str]:
    root = new_run_dir(spark, job)
    return TableStore(spark, f"{root}/store"), f"{root}/checkpoint"


def _topic(tables_dir: str, table: str = "change_messages", topic: str | None = None) -> TopicSource:
    src = TopicSource(path=table_path(tables_dir, table))
    return src if topic is None else TopicSource(topic=topic, path=src.path)


def stream_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw key and value bytes of the transaction topic with their positions, each row once."""
    store, ckpt = _run(spark, "stream_scan")
    stream_raw(spark, _topic(tables_dir), store, ckpt)
    return store.read("raw", "key binary, value binary, topic string, partition int, offset long")


def _running(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    store, ckpt = _run(spark, f"running_{name}")
    running.running_totals(spark, _topic(tables_dir), store, ckpt, name)
    return running.current_totals(store, name)


def stream_sales_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running sales totals per invoice, product and date over the change stream."""
    return _running(spark, tables_dir, "sales")


def stream_invoice_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _running(spark, tables_dir, "invoices")


def stream_shipment_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _running(spark, tables_dir, "logistics")


def stream_product_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _running(spark, tables_dir, "inventory_track")


def stream_invoice_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct invoices and accepted lines seen on the change stream."""
    totals = _running(spark, tables_dir, running.INVOICE_COUNT)
    return totals.agg(F.count("invoice_number").cast("long").alias("invoices"),
                      F.coalesce(F.sum("lines"), F.lit(0)).cast("long").alias("lines"))


def _staged(spark: SparkSession, tables_dir: str, names: tuple[str, ...], with_rejected: bool,
            job: str) -> TableStore:
    store, ckpt = _run(spark, job)
    stage_stream(spark, _topic(tables_dir), store, ckpt, names, with_rejected)
    return store


def stream_time_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_staging(_staged(spark, tables_dir, ("time",), False, "stream_time"), "time")


def stream_customer_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_staging(_staged(spark, tables_dir, ("customer",), False, "stream_customer"), "customer")


def stream_product_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_staging(_staged(spark, tables_dir, ("products",), False, "stream_products"), "products")


def stream_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages of the transaction topic that cannot become lines, with the first reason."""
    return staging_scan(_staged(spark, tables_dir, (), True, "stream_quarantine"), REJECTED)


def stream_star_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seven staging tables kept from the change stream, plus the rejected messages; row counts."""
    store = _staged(spark, tables_dir, star.STAR_TABLE_NAMES, True, "stream_star_schema")
    return staging_counts(store, (*star.STAR_TABLE_NAMES, REJECTED))


def stream_late_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that came after their day was closed, with the staging rows they changed."""
    store, ckpt = _run(spark, "stream_late_lines")
    late.stream_late_lines(spark, _topic(tables_dir), store, ckpt)
    return late.changed_rows(store)


def track_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock level of each product by day: units moved by the stock topic less units sold."""
    store, ckpt = _run(spark, "track_stock")
    stock.track_stock(spark, _topic(tables_dir, topic=stock.MOVES_TOPIC), _topic(tables_dir), store, ckpt)
    return stock.stock_levels(store)


def capture_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every transaction row, captured as a stream, published once as a flat JSON record."""
    store, ckpt = _run(spark, "capture_transactions")
    capture(spark, table_path(tables_dir, "transaction_lines"), store, ckpt)
    rows = store.read(TOPIC_TABLE, "key binary, value binary, topic string")
    return rows.select("key", F.col("value").cast("string").alias("value"), "topic")


def envelope_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines unwrapped from inserts and snapshot reads of the transaction table's envelopes."""
    store, ckpt = _run(spark, "envelope_stream_ingest")
    envelopes.envelope_stream_ingest(spark, _topic(tables_dir, "change_envelopes"), store, ckpt)
    return store.read(envelopes.LINES)


def envelope_star_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging tables from the envelope topic, plus the update and delete counts."""
    store, ckpt = _run(spark, "envelope_star_schema")
    envelopes.envelope_star_schema(spark, _topic(tables_dir, "change_envelopes"), store, ckpt)
    ops = envelopes.operation_counts(store)
    extra = [ops.filter(F.col("status") == s).agg(F.coalesce(F.sum("envelopes"), F.lit(0)).cast("long")
                                                   .alias("row_count")).select(F.lit(n).alias("table_name"),
                                                                               "row_count")
             for s, n in (("update", "updates"), ("delete", "deletes"))]
    out = staging_counts(store)
    for e in extra:
        out = out.unionByName(e)
    return out


def mirror_customer_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current copy of the customer accounts table from its change stream."""
    store, ckpt = _run(spark, "mirror_customer_accounts")
    envelopes.mirror_customer_accounts(
        spark, _topic(tables_dir, "change_envelopes", envelopes.ACCOUNTS_TOPIC), store, ckpt)
    return envelopes.read_mirror(store)


def _over_accepted(sql: str) -> str:
    return sql.replace("FROM transaction_lines", f"FROM {ACCEPTED_LINES} AS transaction_lines")


STREAM_SALES_TOTALS_SQL = _over_accepted(FACT_SALES_SQL)
STREAM_INVOICE_TOTALS_SQL = _over_accepted(INVOICE_TOTALS_SQL)
STREAM_SHIPMENT_WEIGHTS_SQL = _over_accepted(SHIPMENT_WEIGHTS_SQL)
STREAM_PRODUCT_UNITS_SQL = _over_accepted(DAILY_PRODUCT_UNITS_SQL)
STREAM_TIME_DIMENSION_SQL = _over_accepted(DIM_TIME_SQL)
STREAM_CUSTOMER_DIMENSION_SQL = _over_accepted(DIM_CUSTOMER_SQL)
STREAM_PRODUCT_DIMENSION_SQL = _over_accepted(DIM_PRODUCT_SQL)

STREAM_INVOICE_COUNT_SQL = f"""
SELECT CAST(count(DISTINCT invoice_number) AS BIGINT) AS invoices, CAST(count(*) AS BIGINT) AS lines
FROM {ACCEPTED_LINES}
"""

def _late_sql() -> str:
    """Late lines joined with each table's groups; of "latest" tables, with the lines that rank first."""
    position = "m.\"partition\" = a.\"partition\" AND m.\"offset\" = a.\"offset\" AND m.topic = 'shopdb.public.transactions'"
    lines = (f"SELECT a.*, CASE WHEN order_time >= 0 AND order_time < 86400000000 THEN order_time END AS t, "
             f"CAST(timezone('UTC', m.timestamp) + INTERVAL 3 HOUR AS DATE) - 7 AS open_from "
             f"FROM {ACCEPTED_LINES} a JOIN change_messages m ON {position}")
    columns = {"invoice_number": "BIGINT", "product_code": "VARCHAR", "crm": "VARCHAR", "location": "VARCHAR"}
    sums = {"total_amount": ("total_price", "DOUBLE"), "total_weight": ("total_weight", "DOUBLE"), "total_quantity": ("quantity", "BIGINT")}
    order = "order_date DESC NULLS LAST, t DESC NULLS LAST, invoice_number DESC NULLS LAST"
    ranks = {"time": "t DESC NULLS LAST",
             "customer": f"{order}, customer_name DESC NULLS LAST, credit_limit DESC NULLS LAST, location DESC NULLS LAST",
             "products": f"{order}, product_name DESC NULLS LAST, weight DESC NULLS LAST"}
    parts = []
    for name, table in star.STAR_TABLES.items():
        group = f"PARTITION BY {', '.join(table.key)}"
        keys = ", ".join(c if c in table.key else f"CAST(NULL AS {kind}) AS {c}" for c, kind in columns.items())
        totals = ", ".join(f"CAST(sum({of}) OVER ({group}) AS {kind}) AS {c}" if c in table.values and table.kind == "sum"
                           else f"CAST(NULL AS {kind}) AS {c}" for c, (of, kind) in sums.items())
        place = f"rank() OVER ({group} ORDER BY {ranks[name]})" if name in ranks else "1"
        parts.append(f"SELECT * EXCLUDE (place) FROM (SELECT \"partition\", \"offset\", '{name}' AS table_name, order_date, open_from, "
                     f"{keys}, {totals}, {place} AS place FROM lines) WHERE place = 1 AND order_date < open_from")
    return f"WITH lines AS ({lines})\n" + "\nUNION ALL\n".join(parts)


STREAM_LATE_LINES_SQL = _late_sql()

STREAM_QUARANTINE_SQL = f"""
SELECT "partition", "offset", v AS value, reason FROM {DECODED_MESSAGES} WHERE reason IS NOT NULL
"""

STREAM_SCAN_SQL = """
SELECT key, value, topic, "partition", "offset" FROM change_messages WHERE topic = 'shopdb.public.transactions'
"""



def _counts_over(source: str, names: tuple[str, ...]) -> str:
    from dukaflow.jobs.warehouse import STAR_SQL

    return "\nUNION ALL\n".join(
        f"SELECT '{n}' AS table_name, CAST(count(*) AS BIGINT) AS row_count "
        f"FROM ({STAR_SQL[n].replace('FROM transaction_lines', f'FROM {source} AS transaction_lines')})"
        for n in names)


STREAM_STAR_SCHEMA_SQL = (_counts_over(ACCEPTED_LINES, star.STAR_TABLE_NAMES)
                          + f"\nUNION ALL\nSELECT 'rejected', CAST(count(*) AS BIGINT) FROM {DECODED_MESSAGES} "
                            "WHERE reason IS NOT NULL")

APPEND_SINK_SQL = f"""
SELECT order_date, {HMS.format(c="t")} AS order_time, CAST(day(order_date) AS INTEGER) AS day,
       CAST(weekofyear(order_date) AS INTEGER) AS week, CAST(month(order_date) AS INTEGER) AS month,
       CAST(year(order_date) AS INTEGER) AS year
FROM (SELECT *, CASE WHEN order_time >= 0 AND order_time < 86400000000 THEN order_time END AS t
      FROM {ACCEPTED_LINES})
"""

# Envelopes of the transaction table: position, op and the after image when it is an object.
_TX_ENVELOPES = (
    "(SELECT \"partition\", \"offset\", op, CASE WHEN json_type(a) = 'OBJECT' THEN a END AS a FROM "
    "(SELECT \"partition\", \"offset\", json_extract_string(j, '$.op') AS op, json_extract(j, '$.after') AS a "
    "FROM (SELECT \"partition\", \"offset\", " + json_object_or_null("decode(value)") + " AS j "
    "FROM change_envelopes WHERE topic = 'shopdb.public.transactions') "
    "WHERE j IS NOT NULL AND json_extract_string(j, '$.source.table') = 'transactions'))")

ENVELOPE_STREAM_INGEST_SQL = f"""
SELECT "partition", "offset", op, {decoded_line_columns("a")}
FROM {_TX_ENVELOPES} WHERE op IN ('c', 'r') AND a IS NOT NULL
"""

_ENVELOPE_LINES = (f"(SELECT {LINE_COLUMN_LIST} FROM ({ENVELOPE_STREAM_INGEST_SQL}) "
                   "WHERE crm IS NOT NULL AND invoice_number IS NOT NULL AND order_date IS NOT NULL "
                   "AND product_code IS NOT NULL)")

ENVELOPE_STAR_SCHEMA_SQL = (_counts_over(_ENVELOPE_LINES, star.STAR_TABLE_NAMES)
                            + f"\nUNION ALL\nSELECT 'updates', CAST(count(*) AS BIGINT) FROM {_TX_ENVELOPES} "
                              "WHERE op = 'u'"
                            + f"\nUNION ALL\nSELECT 'deletes', CAST(count(*) AS BIGINT) FROM {_TX_ENVELOPES} "
                              "WHERE op = 'd'")

_MOVES = ("(SELECT " + json_text("j", "product_code") + " AS product_code, " + json_integer("j", "qty_delta", "INTEGER") + " AS units, "
          "CAST(timezone('UTC', \"timestamp\") + INTERVAL 3 HOUR AS DATE) AS day FROM (SELECT \"timestamp\", "
          + json_object_or_null("decode(value)") + " AS j FROM change_messages WHERE topic = 'shopdb.public.stock_moves'))")

TRACK_STOCK_SQL = f"""
SELECT product_code, day, CAST(sum(moved) AS BIGINT) AS moved, CAST(sum(sold) AS BIGINT) AS sold,
       CAST(sum(sum(moved) - sum(sold)) OVER (PARTITION BY product_code ORDER BY day) AS BIGINT) AS level
FROM (SELECT product_code, day, units AS moved, 0 AS sold FROM {_MOVES} WHERE product_code IS NOT NULL AND units IS NOT NULL
      UNION ALL
      SELECT product_code, order_date, 0, quantity FROM {ACCEPTED_LINES} WHERE quantity IS NOT NULL)
GROUP BY 1, 2
"""
