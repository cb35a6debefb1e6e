"""Change records: encoding table rows, decoding topic messages and envelopes.

A change message carries one transaction line as a flat JSON object with
``order_date`` as a day count and ``order_time`` as microseconds since local
midnight.  An envelope wraps a row image as ``{"before", "after", "source",
"op", "ts_ms"}``.  Decoding never fails a job: a message that cannot become a
line is kept apart with the first reason that applies.

Fields match by exact name, unknown fields are ignored, and a field whose JSON
type does not fit its declared type reads as null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dukaflow.functions import decode_date, decode_time, encode_date, invoice_key, is_json_object
from dukaflow.operators.star import latest_per_key
from dukaflow.schemas import (
    CUSTOMER_ACCOUNT_JSON_SCHEMA,
    LINE_JSON_SCHEMA,
    TRANSACTION_LINE_FIELDS,
    TRANSACTIONS_TOPIC,
)

LINE_COLUMNS = [n for n, _ in TRANSACTION_LINE_FIELDS]

ENVELOPE_SCHEMA = T.StructType([
    T.StructField("before", T.VariantType()),
    T.StructField("after", T.VariantType()),
    T.StructField("source", T.StructType([
        T.StructField("name", T.StringType()),
        T.StructField("db", T.StringType()),
        T.StructField("schema", T.StringType()),
        T.StructField("table", T.StringType()),
        T.StructField("ts_ms", T.LongType()),
        T.StructField("lsn", T.LongType()),
    ])),
    T.StructField("op", T.StringType()),
    T.StructField("ts_ms", T.LongType()),
])

# Reasons for rejecting a change message, in the order they are checked.
REJECT_REASONS = ("null value", "empty value", "not a JSON object", "missing crm",
                  "bad invoice number", "missing order_date", "missing product_code")

# Operations of an envelope whose after image is a row to keep.
UPSERT_OPS = ("c", "r", "u")
INSERT_OPS = ("c", "r")


# --------------------------------------------------------------- encoding

def change_records(lines: DataFrame) -> DataFrame:
    """Transaction rows -> flat JSON change records (``key`` null, ``value`` JSON text).

    Nulls are written as JSON null, decimals as numbers, ``order_date`` as days
    since 1970-01-01 and ``order_time`` as integer microseconds.
    """
    fields = [encode_date("order_date").alias("order_date") if c == "order_date" else F.col(c)
              for c in LINE_COLUMNS]
    value = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    return lines.select(F.lit(None).cast("binary").alias("key"), value.alias("value"))


# --------------------------------------------------------------- decoding

def message_text(messages: DataFrame) -> DataFrame:
    """Key and value bytes as UTF-8 text, keeping the topic position for ordering."""
    return messages.select("topic", "partition", "offset",
                           F.col("key").cast("string").alias("key"),
                           F.col("value").cast("string").alias("value"))


# Text fields that may also be sent as a whole number.
NUMBER_OR_TEXT = ("invoice_number",)


def _untyped(t: T.DataType) -> T.DataType:
    if isinstance(t, T.StructType):
        return T.StructType([T.StructField(f.name, _untyped(f.dataType)) for f in t.fields])
    return T.VariantType()


def _typed(value: Column, t: T.DataType, name: str = "") -> Column:
    """``value`` as ``t`` if its JSON type fits, else null; a variant gives its JSON text."""
    if isinstance(t, T.StructType):
        fields = [_typed(value[f.name], f.dataType, f.name).alias(f.name) for f in t.fields]
        return F.when(value.isNotNull(), F.struct(*fields))
    if isinstance(t, T.VariantType):
        return value.cast("string")
    kind = F.schema_of_variant(value)
    if isinstance(t, T.StringType):
        return F.when(kind.isin("STRING", "BIGINT") if name in NUMBER_OR_TEXT else kind == "STRING", value.cast("string"))
    fits = kind == "BIGINT"
    if isinstance(t, T.DecimalType):
        fits = fits | kind.startswith("DECIMAL") | (kind == "DOUBLE")
    return F.when(fits, F.try_variant_get(value, "$", t.simpleString()))


def decode_json(text: Column, schema: T.StructType) -> Column:
    """Parses JSON text against a fixed schema; missing or mistyped fields are null.

    Spark's own reader turns numbers into text and quoted numbers into numbers,
    so fields are read without a type first and kept only if theirs fits.
    """
    parsed = F.from_json(text, _untyped(schema), {"mode": "PERMISSIVE"})
    # As the element of an array the parsed value has a name, so that it is parsed once and not once per field.
    return F.transform(F.array(parsed), lambda value: _typed(value, schema))[0]


def flatten_record(df: DataFrame, record: str = "record") -> DataFrame:
    """Expands a parsed struct column into top-level columns."""
    others = [c for c in df.columns if c != record]
    return df.select(*others, f"{record}.*")


def line_columns(rec: Column) -> list[Column]:
    """The typed columns of a line from its parsed record."""
    out = []
    for name in LINE_COLUMNS:
        c = rec[name]
        if name == "invoice_number":
            c = invoice_key(c)
        elif name == "order_date":
            c = decode_date(c)
        out.append(c.alias(name))
    return out


def reject_reason(value_text: Column, is_object: Column, crm: Column, inv: Column,
                  order_date: Column, product_code: Column) -> Column:
    """First reason that applies, or null when the message is a usable line."""
    return (F.when(value_text.isNull(), F.lit(REJECT_REASONS[0]))
            .when(value_text.rlike(r"^\s*$"), F.lit(REJECT_REASONS[1]))
            .when(~is_object, F.lit(REJECT_REASONS[2]))
            .when(crm.isNull(), F.lit(REJECT_REASONS[3]))
            .when(inv.isNull(), F.lit(REJECT_REASONS[4]))
            .when(order_date.isNull(), F.lit(REJECT_REASONS[5]))
            .when(product_code.isNull(), F.lit(REJECT_REASONS[6])))


def _computed(**columns: Column) -> Column:
    """Columns that are computed once.

    The optimizer moves a filter below the projection it reads, and would decode a
    message there once for every field that the filter names.  It can't move one
    below a generator.
    """
    return F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()])))


def decode_lines(messages: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Topic rows -> one row each: ``keep`` columns, ``value`` text, decoded line, ``reason``.

    ``reason`` is null for accepted messages.  Works on batch and streaming
    DataFrames alike.
    """
    text = F.col("_text")

    def checked(plain: Column) -> Column:
        # Text that the parsed line gives again, to the letter, has all types right: it needs no look at single fields.
        same = F.to_json(plain, {"ignoreNullFields": "false"}) == text
        return F.when(same, F.struct(F.lit(True).alias("is_object"), plain.alias("rec"))).otherwise(
            F.struct(is_json_object(text).alias("is_object"), decode_json(text, LINE_JSON_SCHEMA).alias("rec")))

    line = F.transform(F.array(F.from_json(text, LINE_JSON_SCHEMA)), checked)[0]
    parsed = (messages.select(*keep, F.col("value").cast("string").alias("_text")).select(*keep, "_text", _computed(_line=line))
              .select(*keep, text.alias("value"), F.col("_line.is_object").alias("_is_object"), F.col("_line.rec").alias("_rec")))
    rec = F.col("_rec")
    out = parsed.select(*keep, "value", "_is_object", *line_columns(rec))
    reason = reject_reason(F.col("value"), F.col("_is_object"), F.col("crm"), F.col("invoice_number"),
                           F.col("order_date"), F.col("product_code"))
    return out.withColumn("reason", reason).drop("_is_object")


# Reasons that mean the message holds no line at all (as opposed to a line with missing keys).
UNREADABLE_REASONS = REJECT_REASONS[:3]


def accepted_lines(decoded: DataFrame, keep: tuple[str, ...] = ("partition", "offset"),
                   strict: bool = True) -> DataFrame:
    """Accepted messages of ``decode_lines`` as typed lines.

    ``strict=False`` also accepts lines with missing keys: every JSON object
    is a line, as for records captured from the transaction table itself.
    """
    if strict:
        ok = F.col("reason").isNull()
    else:
        ok = F.col("reason").isNull() | ~F.col("reason").isin(*UNREADABLE_REASONS)
    return decoded.filter(ok).select(*keep, *LINE_COLUMNS)


def rejected_messages(decoded: DataFrame, keep: tuple[str, ...] = ("partition", "offset"),
                      strict: bool = True) -> DataFrame:
    """Rejected messages of ``decode_lines`` with their value text and reason."""
    bad = F.col("reason").isNotNull() if strict else F.col("reason").isin(*UNREADABLE_REASONS)
    return decoded.filter(bad).select(*keep, "value", "reason")


def decode_messages(messages: DataFrame, topic: str = TRANSACTIONS_TOPIC) -> tuple[DataFrame, DataFrame]:
    """(accepted lines, rejected messages) of one topic."""
    decoded = decode_lines(messages.filter(F.col("topic") == F.lit(topic)))
    return accepted_lines(decoded), rejected_messages(decoded)


def decode_date_time(messages: DataFrame, topic: str = TRANSACTIONS_TOPIC) -> DataFrame:
    """Decoded ``order_date`` and 'HH:mm:ss' ``order_time`` of every JSON-object message."""
    text, rec = F.col("value").cast("string"), F.col("_rec")
    times = T.StructType([T.StructField("order_date", T.IntegerType()), T.StructField("order_time", T.LongType())])
    return (messages.filter((F.col("topic") == F.lit(topic)) & is_json_object(text))
            .select("partition", "offset", decode_json(text, times).alias("_rec"))
            .select("partition", "offset",
                    decode_date(rec["order_date"]).alias("order_date"),
                    decode_time(rec["order_time"]).alias("order_time")))


# -------------------------------------------------------------- envelopes

def envelope_schema(image: T.StructType | None = None) -> T.StructType:
    """Envelope schema; row images as raw JSON text, or parsed against ``image``."""
    if image is None:
        return ENVELOPE_SCHEMA
    return T.StructType([T.StructField("before", image), T.StructField("after", image),
                         *[f for f in ENVELOPE_SCHEMA.fields if f.name not in ("before", "after")]])


def parse_envelopes(envelopes: DataFrame, keep: tuple[str, ...] = ("topic", "partition", "offset"),
                    image: T.StructType | None = None) -> DataFrame:
    """Topic rows -> ``keep`` columns, ``tombstone``, ``is_object`` and the envelope fields.

    With ``image`` the before/after images are parsed in the same pass; an
    image that is not a JSON object then reads as null.
    """
    text = F.col("value").cast("string")
    env = F.col("_env")
    return envelopes.select(
        *keep,
        F.col("value").isNull().alias("tombstone"),
        _computed(is_object=is_json_object(text), _env=decode_json(text, envelope_schema(image))),
    ).select(
        *keep, "tombstone", "is_object",
        env["op"].alias("op"),
        env["before"].alias("before"),
        env["after"].alias("after"),
        env["source"].alias("source"),
        env["ts_ms"].alias("ts_ms"),
    )


def unwrap_changes(envelopes: DataFrame) -> DataFrame:
    """Envelopes -> operation and new row image; deletes, tombstones and junk give no row."""
    env = parse_envelopes(envelopes)
    return (env.filter(F.col("is_object") & F.col("op").isin(*UPSERT_OPS))
            .select("partition", "offset", "op", F.col("source.table").alias("source_table"),
                    F.col("after").alias("after_json")))


def route_tables(envelopes: DataFrame, allowed: tuple[str, ...] = ("public.transactions",)) -> DataFrame:
    """Envelopes of allow-listed ``schema.table`` sources with their topic ``server.schema.table``."""
    env = parse_envelopes(envelopes)
    qualified = F.concat_ws(".", F.col("source.schema"), F.col("source.table"))
    return (env.filter(F.col("is_object") & F.col("source.schema").isNotNull()
                       & F.col("source.table").isNotNull() & qualified.isin(*allowed))
            .select("partition", "offset", qualified.alias("qualified_table"),
                    F.concat_ws(".", F.col("source.name"), F.col("source.schema"),
                                F.col("source.table")).alias("routed_topic")))


def op_report(envelopes: DataFrame) -> DataFrame:
    """Envelope count per topic and operation ('tombstone' for null values, 'invalid' for junk)."""
    env = parse_envelopes(envelopes)
    op = (F.when(F.col("tombstone"), F.lit("tombstone"))
          .when(F.col("is_object") & F.col("op").isNotNull(), F.col("op"))
          .otherwise(F.lit("invalid")))
    return env.groupBy("topic", op.alias("op")).agg(F.count(F.lit(1)).alias("envelopes"))


def transaction_envelopes(envelopes: DataFrame, topic: str = TRANSACTIONS_TOPIC,
                          keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Envelopes of the transaction table: ``keep``, ``op``, ``status`` and the decoded after image.

    ``status`` is 'line' for an insert or snapshot read with a row image,
    'skipped' for a tombstone, 'update' or 'delete' for those operations, and
    'undecodable' otherwise.  Envelopes of other source tables are dropped.
    """
    env = parse_envelopes(envelopes.filter(F.col("topic") == F.lit(topic)), keep=keep, image=LINE_JSON_SCHEMA)
    env = env.filter(F.col("tombstone") | ~F.col("is_object") | (F.col("source.table") == "transactions"))
    status = (F.when(F.col("tombstone"), F.lit("skipped"))
              .when(~F.col("is_object"), F.lit("undecodable"))
              .when(F.col("op") == "u", F.lit("update"))
              .when(F.col("op") == "d", F.lit("delete"))
              .when(F.col("op").isin(*INSERT_OPS) & F.col("after").isNotNull(), F.lit("line"))
              .otherwise(F.lit("undecodable")))
    return env.select(*keep, "op", status.alias("status"), *line_columns(F.col("after")))


def account_events(envelopes: DataFrame) -> DataFrame:
    """Change events of the customer accounts table, keyed by crm, with their ordering."""
    env = parse_envelopes(envelopes, image=CUSTOMER_ACCOUNT_JSON_SCHEMA)
    env = env.filter(F.col("is_object") & (F.col("source.table") == "customer_accounts"))
    crm = F.when(F.col("op") == "d", F.col("before.crm")).otherwise(F.col("after.crm"))
    return (env.select(crm.alias("crm"), F.col("source.ts_ms").alias("source_ts_ms"),
                       F.col("source.lsn").alias("source_lsn"), "partition", "offset",
                       F.coalesce(F.col("op") == "d", F.lit(False)).alias("deleted"),
                       F.col("after.customer_name").alias("customer_name"),
                       F.col("after.location").alias("location"),
                       F.col("after.credit_limit").alias("credit_limit"))
            .filter(F.col("crm").isNotNull()))


ACCOUNT_EVENT_ORDER = ("source_ts_ms", "source_lsn", "partition", "offset")
ACCOUNT_VALUES = ("deleted", "customer_name", "location", "credit_limit")


def _latest_events(events: DataFrame) -> DataFrame:
    return latest_per_key(events, ("crm",), ACCOUNT_EVENT_ORDER + ACCOUNT_VALUES)


def mirror_accounts(events: DataFrame) -> DataFrame:
    """Current customer accounts: the latest event per crm decides; a delete removes the key."""
    return _latest_events(events).filter(~F.col("deleted")).select("crm", "customer_name", "location", "credit_limit")


def deleted_accounts(events: DataFrame) -> DataFrame:
    """Customers (``crm``) whose account was deleted and not created again."""
    return _latest_events(events).filter("deleted").select("crm")
