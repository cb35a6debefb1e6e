"""Table declarations: every table is declared once, with its schema and key.

Money is decimal(18,2) and weights decimal(18,3) inside the engine; the
warehouse stores both as double.  Dates and times of day are wall-clock values
at the shop, stored without a zone: ``order_date`` is a date and
``order_time`` microseconds since local midnight.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
WEIGHT = T.DecimalType(18, 3)

# Local time zone of the shop (UTC+3, no daylight saving).
SHOP_TIME_ZONE = "Africa/Nairobi"

# Topic that carries the captured rows of the transaction table.
TRANSACTIONS_TOPIC = "shopdb.public.transactions"

MICROS_PER_DAY = 86_400_000_000


@dataclass(frozen=True)
class TableSpec:
    """Name, schema, natural key and required (non-null) columns of a table."""

    name: str
    schema: T.StructType
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = field(default=())

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# ---------------------------------------------------------------- inputs

TRANSACTION_LINE_FIELDS: tuple[tuple[str, T.DataType], ...] = (
    ("customer_name", T.StringType()),
    ("crm", T.StringType()),
    ("credit_limit", MONEY),
    ("location", T.StringType()),
    ("invoice_number", T.StringType()),
    ("order_date", T.DateType()),
    ("order_time", T.LongType()),
    ("product_name", T.StringType()),
    ("product_code", T.StringType()),
    ("quantity", T.IntegerType()),
    ("weight", WEIGHT),
    ("total_weight", WEIGHT),
    ("price", MONEY),
    ("total_price", MONEY),
)

TRANSACTION_LINES = TableSpec("transaction_lines", _struct(*TRANSACTION_LINE_FIELDS))

PRODUCT_CATALOG = TableSpec(
    "product_catalog",
    _struct(("product_code", T.StringType()), ("product_name", T.StringType()),
            ("weight", WEIGHT), ("price", MONEY)),
    key=("product_code",),
)

CUSTOMER_CATALOG = TableSpec(
    "customer_catalog",
    _struct(("crm", T.StringType()), ("customer_name", T.StringType()),
            ("location", T.StringType()), ("credit_limit", MONEY)),
    key=("crm",),
)

# Columns of a change topic, as a Kafka source delivers them.
TOPIC_FIELDS: tuple[tuple[str, T.DataType], ...] = (
    ("key", T.BinaryType()),
    ("value", T.BinaryType()),
    ("topic", T.StringType()),
    ("partition", T.IntegerType()),
    ("offset", T.LongType()),
    ("timestamp", T.TimestampType()),
    ("timestampType", T.IntegerType()),
)

CHANGE_MESSAGES = TableSpec("change_messages", _struct(*TOPIC_FIELDS), key=("topic", "partition", "offset"))
CHANGE_ENVELOPES = TableSpec("change_envelopes", _struct(*TOPIC_FIELDS), key=("topic", "partition", "offset"))

ORDER_REQUESTS = TableSpec(
    "order_requests",
    _struct(("order_id", T.LongType()), ("line_no", T.IntegerType()), ("crm", T.StringType()),
            ("product_code", T.StringType()), ("quantity", T.IntegerType()),
            ("ordered_at", T.TimestampType())),
    key=("order_id", "line_no"),
)

INPUT_TABLES = {t.name: t for t in (TRANSACTION_LINES, PRODUCT_CATALOG, CUSTOMER_CATALOG,
                                     CHANGE_MESSAGES, CHANGE_ENVELOPES, ORDER_REQUESTS)}

# JSON image of one transaction line inside a change record.  order_date is a
# day count and order_time a microsecond count; invoice_number is read as text
# so that both "INV00042" and 42 survive decoding.
LINE_JSON_SCHEMA = _struct(
    ("customer_name", T.StringType()),
    ("crm", T.StringType()),
    ("credit_limit", MONEY),
    ("location", T.StringType()),
    ("invoice_number", T.StringType()),
    ("order_date", T.IntegerType()),
    ("order_time", T.LongType()),
    ("product_name", T.StringType()),
    ("product_code", T.StringType()),
    ("quantity", T.IntegerType()),
    ("weight", WEIGHT),
    ("total_weight", WEIGHT),
    ("price", MONEY),
    ("total_price", MONEY),
)

# Decoded transaction line (invoice number already turned into its key).
DECODED_LINE_FIELDS: tuple[tuple[str, T.DataType], ...] = tuple(
    (n, T.LongType() if n == "invoice_number" else t) for n, t in TRANSACTION_LINE_FIELDS
)

CUSTOMER_ACCOUNT_JSON_SCHEMA = _struct(
    ("crm", T.StringType()), ("customer_name", T.StringType()),
    ("location", T.StringType()), ("credit_limit", MONEY),
)

# -------------------------------------------------------------- warehouse

SALES_FACT = TableSpec(
    "sales_fact",
    _struct(("invoice_number", T.LongType()), ("order_date", T.DateType()), ("product_code", T.StringType()),
            ("total_amount", T.DoubleType()), ("total_weight", T.DoubleType())),
    key=("invoice_number", "order_date", "product_code"),
    required=("invoice_number", "order_date", "product_code", "total_amount", "total_weight"),
)
TIME_DIMENSION = TableSpec(
    "time_dimension",
    _struct(("order_date", T.DateType()), ("day", T.IntegerType()), ("month", T.IntegerType()),
            ("order_time", T.StringType()), ("week", T.IntegerType()), ("year", T.IntegerType())),
    key=("order_date",),
    required=("order_date", "day", "month", "week", "year"),
)
CUSTOMER_DIMENSION = TableSpec(
    "customer_dimension",
    _struct(("crm", T.StringType()), ("credit_limit", T.DoubleType()), ("customer_name", T.StringType()),
            ("location", T.StringType())),
    key=("crm",),
    required=("crm", "credit_limit", "customer_name", "location"),
)
INVOICE_DIMENSION = TableSpec(
    "invoice_dimension",
    _struct(("invoice_number", T.LongType()), ("crm", T.StringType()), ("order_date", T.DateType()),
            ("total_amount", T.DoubleType()), ("payment_received", T.DoubleType()), ("balance", T.DoubleType())),
    key=("invoice_number", "order_date", "crm"),
    required=("invoice_number", "crm", "order_date", "total_amount"),
)
LOGISTICS_DIMENSION = TableSpec(
    "logistics_dimension",
    _struct(("invoice_number", T.LongType()), ("crm", T.StringType()), ("location", T.StringType()),
            ("total_weight", T.DoubleType())),
    key=("invoice_number", "crm", "location"),
    required=("invoice_number", "crm", "location", "total_weight"),
)
PRODUCT_DIMENSION = TableSpec(
    "product_dimension",
    _struct(("product_code", T.StringType()), ("product_name", T.StringType()), ("weight", T.DoubleType())),
    key=("product_code",),
    required=("product_code", "product_name", "weight"),
)
INVENTORY_TRACK_DIMENSION = TableSpec(
    "inventory_track_dimension",
    _struct(("product_code", T.StringType()), ("order_date", T.DateType()), ("total_quantity", T.LongType())),
    key=("product_code", "order_date"),
    required=("product_code", "order_date", "total_quantity"),
)

# Staging table -> warehouse table, in publishing order.
WAREHOUSE_TABLES: dict[str, TableSpec] = {
    "sales": SALES_FACT,
    "customer": CUSTOMER_DIMENSION,
    "time": TIME_DIMENSION,
    "invoices": INVOICE_DIMENSION,
    "logistics": LOGISTICS_DIMENSION,
    "inventory_track": INVENTORY_TRACK_DIMENSION,
    "products": PRODUCT_DIMENSION,
}
