"""Single operators run over the input tables: decoding steps, scalar functions and sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dukaflow import functions as fn
from dukaflow.jobs.sqlparts import HMS, TOPIC_MESSAGES, json_decimal, json_integer, json_text
from dukaflow.jobs.star import FACT_SALES_SQL, INVOICE_TOTALS_SQL
from dukaflow.operators import changes, star
from dukaflow.plans import ingest
from dukaflow.plans.staging import build_staging, read_staging, staging_scan as scan
from dukaflow.schemas import INVOICE_DIMENSION, LINE_JSON_SCHEMA, SALES_FACT, TRANSACTION_LINES
from dukaflow.session import new_run_dir
from dukaflow.sinks import warehouse as wh
from dukaflow.sinks.store import TableStore
from dukaflow.sources import TopicSource, read_catalogs, read_input, scan_parallel, stream_scan
from dukaflow.sources.tables import table_path
from dukaflow.streaming.sinks import append_sink as append_stream
from dukaflow.streaming.sinks import snapshot_sink as snapshot_stream


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    msgs = read_input(spark, tables_dir, "change_messages")
    return scan_parallel(msgs.filter(F.col("topic") == F.lit(changes.TRANSACTIONS_TOPIC)))


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_input(spark, tables_dir, "transaction_lines")


def message_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message keys and values of the transaction topic as text, with their positions."""
    return changes.message_text(_messages(spark, tables_dir))


def decode_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each message value parsed against the fixed line schema (one struct column)."""
    msgs = _messages(spark, tables_dir)
    return msgs.select("partition", "offset",
                       changes.decode_json(F.col("value").cast("string"), LINE_JSON_SCHEMA).alias("record"))


def flatten_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed message values expanded into one column per field, as they were parsed."""
    return changes.flatten_record(decode_json(spark, tables_dir))


def decode_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Epoch-day order dates of the topic's messages as dates."""
    rec = changes.decode_json(F.col("value").cast("string"), LINE_JSON_SCHEMA)
    return _messages(spark, tables_dir).select("partition", "offset",
                                               fn.decode_date(rec["order_date"]).alias("order_date"))


def decode_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Microsecond times of day of the topic's messages as 'HH:mm:ss' text."""
    rec = changes.decode_json(F.col("value").cast("string"), LINE_JSON_SCHEMA)
    return _messages(spark, tables_dir).select("partition", "offset",
                                               fn.decode_time(rec["order_time"]).alias("order_time"))


def _calendar(spark: SparkSession, tables_dir: str, name: str, part) -> DataFrame:
    dates = _lines(spark, tables_dir).select("order_date").filter(F.col("order_date").isNotNull()).distinct()
    return dates.select("order_date", part("order_date").alias(name))


def calendar_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _calendar(spark, tables_dir, "day", fn.calendar_day)


def calendar_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _calendar(spark, tables_dir, "week", fn.calendar_week)


def calendar_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _calendar(spark, tables_dir, "month", fn.calendar_month)


def calendar_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _calendar(spark, tables_dir, "year", fn.calendar_year)


def line_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantity times unit price of every order request line priced from the catalog."""
    products, _ = read_catalogs(spark, tables_dir)
    reqs = read_input(spark, tables_dir, "order_requests").join(F.broadcast(products), "product_code")
    return reqs.select("order_id", "line_no", "quantity", "price",
                       fn.line_amount("quantity", "price").alias("line_amount"))


def line_weight(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantity times unit weight of every order request line priced from the catalog."""
    products, _ = read_catalogs(spark, tables_dir)
    reqs = read_input(spark, tables_dir, "order_requests").join(F.broadcast(products), "product_code")
    return reqs.select("order_id", "line_no", "quantity", "weight",
                       fn.line_weight("quantity", "weight").alias("line_weight"))


def staging_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staged invoice table read back whole after a batch build."""
    staging = TableStore(spark, new_run_dir(spark, "staging_scan"))
    build_staging(staging, _lines(spark, tables_dir), ("invoices",))
    return scan(staging, "invoices")


def create_source_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The transaction table created over the existing lines (without copying them) and read back."""
    store = TableStore(spark, new_run_dir(spark, "create_source_table"))
    ingest.create_source_table(store, existing=table_path(tables_dir, "transaction_lines"))
    ingest.create_source_table(store, existing=table_path(tables_dir, "transaction_lines"))
    return store.read(ingest.TRANSACTIONS, TRANSACTION_LINES.schema)


def append_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The transaction table after the order requests' lines were appended to it once."""
    products, customers = read_catalogs(spark, tables_dir)
    store = TableStore(spark, new_run_dir(spark, "append_transactions"))
    ingest.create_source_table(store, existing=table_path(tables_dir, "transaction_lines"))
    ingest.ingest_orders(spark, store, read_input(spark, tables_dir, "order_requests"), customers, products)
    return store.read(ingest.TRANSACTIONS, TRANSACTION_LINES.schema)


def snapshot_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units per product and date from the change stream, replaced in full after each micro-batch."""
    root = new_run_dir(spark, "snapshot_sink")
    store = TableStore(spark, f"{root}/store")
    lines = changes.accepted_lines(changes.decode_lines(
        stream_scan(spark, TopicSource(path=table_path(tables_dir, "change_messages")))), keep=())
    totals = star.contribute("inventory_track", star.keyed_lines(lines))
    snapshot_stream(totals, store, "inventory_track", f"{root}/checkpoint")
    return star.finish("inventory_track", store.read("inventory_track"))


def append_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date, time and calendar parts of every accepted message, appended micro-batch by micro-batch."""
    root = new_run_dir(spark, "append_sink")
    store = TableStore(spark, f"{root}/store")
    lines = changes.accepted_lines(changes.decode_lines(
        stream_scan(spark, TopicSource(path=table_path(tables_dir, "change_messages")))), keep=())
    rows = lines.select("order_date", fn.decode_time("order_time").alias("order_time"),
                        fn.calendar_day("order_date").alias("day"), fn.calendar_week("order_date").alias("week"),
                        fn.calendar_month("order_date").alias("month"), fn.calendar_year("order_date").alias("year"))
    append_stream(rows, store, "time_rows", f"{root}/checkpoint")
    return store.read("time_rows")


def warehouse_overwrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The warehouse sales fact after replacing it twice with the same valid rows."""
    staging = TableStore(spark, new_run_dir(spark, "warehouse_overwrite_staging"))
    warehouse = TableStore(spark, new_run_dir(spark, "warehouse_overwrite"))
    build_staging(staging, _lines(spark, tables_dir), ("sales",))
    valid, _ = wh.split_conformed(wh.conform_schema(read_staging(staging, "sales"), SALES_FACT), SALES_FACT)
    wh.warehouse_overwrite(warehouse, {SALES_FACT.name: valid})
    wh.warehouse_overwrite(warehouse, {SALES_FACT.name: valid})
    return warehouse.read(SALES_FACT.name, SALES_FACT.schema)


def add_placeholders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged invoices widened with the payment columns the warehouse declares, as typed nulls."""
    staged = star.contribute("invoices", star.keyed_lines(_lines(spark, tables_dir)))
    narrow = staged.select("invoice_number", "crm", "order_date",
                           F.col("total_amount").cast("double").alias("total_amount"))
    return wh.add_placeholders(narrow, INVOICE_DIMENSION).select(*INVOICE_DIMENSION.columns)


MESSAGE_TEXT_SQL = """
SELECT topic, "partition", "offset", decode(key) AS key, decode(value) AS value
FROM change_messages WHERE topic = 'shopdb.public.transactions'
"""

DECODE_DATE_SQL = f"""
SELECT "partition", "offset", CAST(DATE '1970-01-01' + {json_integer("j", "order_date", "INTEGER")} AS DATE)
       AS order_date FROM {TOPIC_MESSAGES}
"""

DECODE_TIME_SQL = f"""
SELECT "partition", "offset", {HMS.format(c="t")} AS order_time
FROM (SELECT *, CASE WHEN ot >= 0 AND ot < 86400000000 THEN ot END AS t
      FROM (SELECT *, {json_integer("j", "order_time", "BIGINT")} AS ot FROM {TOPIC_MESSAGES}))
"""


def _calendar_sql(name: str, fn_sql: str) -> str:
    return (f"SELECT order_date, CAST({fn_sql}(order_date) AS INTEGER) AS {name} "
            "FROM (SELECT DISTINCT order_date FROM transaction_lines WHERE order_date IS NOT NULL)")


CALENDAR_DAY_SQL = _calendar_sql("day", "day")
CALENDAR_WEEK_SQL = _calendar_sql("week", "weekofyear")
CALENDAR_MONTH_SQL = _calendar_sql("month", "month")
CALENDAR_YEAR_SQL = _calendar_sql("year", "year")

LINE_AMOUNT_SQL = """
SELECT r.order_id, r.line_no, r.quantity, p.price, CAST(r.quantity * p.price AS DECIMAL(18, 2)) AS line_amount
FROM order_requests r JOIN product_catalog p ON r.product_code = p.product_code
"""

LINE_WEIGHT_SQL = """
SELECT r.order_id, r.line_no, r.quantity, p.weight, CAST(r.quantity * p.weight AS DECIMAL(18, 3)) AS line_weight
FROM order_requests r JOIN product_catalog p ON r.product_code = p.product_code
"""

STAGING_SCAN_SQL = INVOICE_TOTALS_SQL

ADD_PLACEHOLDERS_SQL = INVOICE_TOTALS_SQL

def _raw_text(doc: str, field: str) -> str:
    # A field read as text keeps a JSON number as its digits, as the parser does.
    return (f"CASE WHEN json_type({doc}, '$.{field}') IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE') "
            f"THEN json_extract_string({doc}, '$.{field}') END")


FLATTEN_RECORD_SQL = f"""
SELECT "partition", "offset",
       {json_text("j", "customer_name")} AS customer_name, {json_text("j", "crm")} AS crm,
       {json_decimal("j", "credit_limit", 2)} AS credit_limit, {json_text("j", "location")} AS location,
       {_raw_text("j", "invoice_number")} AS invoice_number,
       {json_integer("j", "order_date", "INTEGER")} AS order_date,
       {json_integer("j", "order_time", "BIGINT")} AS order_time,
       {json_text("j", "product_name")} AS product_name, {json_text("j", "product_code")} AS product_code,
       {json_integer("j", "quantity", "INTEGER")} AS quantity, {json_decimal("j", "weight", 3)} AS weight,
       {json_decimal("j", "total_weight", 3)} AS total_weight, {json_decimal("j", "price", 2)} AS price,
       {json_decimal("j", "total_price", 2)} AS total_price
FROM {TOPIC_MESSAGES}
"""

WAREHOUSE_OVERWRITE_SQL = f"""
SELECT * FROM ({FACT_SALES_SQL})
WHERE invoice_number IS NOT NULL AND order_date IS NOT NULL AND product_code IS NOT NULL
  AND total_amount IS NOT NULL AND total_weight IS NOT NULL
"""

CREATE_SOURCE_TABLE_SQL = """
SELECT customer_name, crm, credit_limit, location, invoice_number, order_date, order_time, product_name,
       product_code, quantity, weight, total_weight, price, total_price FROM transaction_lines
"""

