"""The seven star-schema tables built from transaction lines.

Every table is built in three steps that also make it incremental:

``contribute``  one batch of lines -> one row per key (partial sums, or the
                latest candidate row together with its ordering values);
``merge``       any union of contributions -> one row per key again;
``finish``      staged rows -> the published columns and types.

Sums are additive and "latest" is a maximum over an explicit ordering, so
``merge(contribute(a) | contribute(b)) == contribute(a | b)`` for any split of
the lines into batches, in any order, and merging a contribution twice into a
"latest" table changes nothing.  A batch build is ``finish(contribute(all))``;
the streaming and backfill jobs stage contributions and merge on read.

Grouped sums run as partial (map-side) plus final hash aggregation, so a
customer holding a large share of all lines never lands in one task whole.
"Latest" is ``max`` over one struct of ordering values followed by the row's
values: nulls compare lowest, ties fall to the values, and the result is a
single deterministic row without a window or a sort of the whole group.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dukaflow.functions import (
    calendar_day,
    calendar_month,
    calendar_week,
    calendar_year,
    decode_time,
    invoice_key,
    time_in_range,
)
from dukaflow.schemas import DECODED_LINE_FIELDS

# Staged sums are kept at the widest decimal so that re-merging never widens them.
STAGED_MONEY = T.DecimalType(38, 2)
STAGED_WEIGHT = T.DecimalType(38, 3)

# Ordering of "latest" rows: date, in-range time of day, invoice key.
ORDER_COLUMNS = ("order_date", "order_time", "invoice_number")


@dataclass(frozen=True)
class StarTable:
    name: str
    key: tuple[str, ...]
    kind: str  # "sum" or "latest"
    values: tuple[str, ...]


STAR_TABLES: dict[str, StarTable] = {
    t.name: t for t in (
        StarTable("sales", ("invoice_number", "order_date", "product_code"), "sum",
                  ("total_amount", "total_weight")),
        StarTable("invoices", ("invoice_number", "order_date", "crm"), "sum", ("total_amount",)),
        StarTable("logistics", ("invoice_number", "crm", "location"), "sum", ("total_weight",)),
        StarTable("inventory_track", ("product_code", "order_date"), "sum", ("total_quantity",)),
        StarTable("time", ("order_date",), "latest", ("order_time",)),
        StarTable("customer", ("crm",), "latest",
                  ORDER_COLUMNS + ("customer_name", "credit_limit", "location")),
        StarTable("products", ("product_code",), "latest", ORDER_COLUMNS + ("product_name", "weight")),
    )
}

STAR_TABLE_NAMES = tuple(STAR_TABLES)


def keyed_lines(lines: DataFrame) -> DataFrame:
    """Lines with ``invoice_number`` as the integer invoice key and ``order_time`` in range.

    Accepts transaction-table rows (invoice label text) and decoded change
    records (invoice key already an integer) alike.  ``order_time`` becomes
    null outside 0 <= t < one day, which is how every ordering treats it.
    """
    inv = F.col("invoice_number")
    if not isinstance(lines.schema["invoice_number"].dataType, T.LongType):
        inv = invoice_key(inv)
    return lines.withColumn("invoice_number", inv).withColumn("order_time", time_in_range("order_time"))


def _latest(values: tuple[str, ...]) -> Column:
    return F.max(F.struct(*[F.col(c) for c in values])).alias("_latest")


def _flatten_latest(df: DataFrame, key: tuple[str, ...], values: tuple[str, ...]) -> DataFrame:
    return df.select(*key, *[F.col("_latest")[c].alias(c) for c in values])


def latest_per_key(df: DataFrame, key: tuple[str, ...], values: tuple[str, ...]) -> DataFrame:
    """One row per key: the row with the greatest ``values`` tuple (nulls lowest).

    Put the ordering columns first in ``values`` and the remaining columns after
    them as the tie-break.  Rows with a null key are dropped.
    """
    keep = df
    for k in key:
        keep = keep.filter(F.col(k).isNotNull())
    return _flatten_latest(keep.groupBy(*key).agg(_latest(values)), key, values)


def contribute(name: str, lines: DataFrame, by: tuple[str, ...] = (), keep: tuple[str, ...] = ()) -> DataFrame:
    """One batch of keyed lines (see ``keyed_lines``) -> staged rows of table ``name``.

    With ``by``, the batch is split into chunks by those columns and each chunk
    contributes its own rows (a key may then appear once per chunk).  The columns
    ``keep`` of ``by`` stay in front of the staged ones.
    """
    t = STAR_TABLES[name]
    keys = list(dict.fromkeys([*by, *t.key]))
    if name == "sales":
        out = lines.groupBy(*keys).agg(
            F.sum("total_price").cast(STAGED_MONEY).alias("total_amount"),
            F.sum("total_weight").cast(STAGED_WEIGHT).alias("total_weight"))
    elif name == "invoices":
        out = lines.groupBy(*keys).agg(F.sum("total_price").cast(STAGED_MONEY).alias("total_amount"))
    elif name == "logistics":
        out = lines.groupBy(*keys).agg(F.sum("total_weight").cast(STAGED_WEIGHT).alias("total_weight"))
    elif name == "inventory_track":
        out = lines.groupBy(*keys).agg(F.sum("quantity").cast("long").alias("total_quantity"))
    elif name == "time":
        out = (lines.filter(F.col("order_date").isNotNull())
               .groupBy(*keys).agg(F.max("order_time").alias("order_time")))
    else:
        known = lines.filter(F.col(t.key[0]).isNotNull())
        out = _flatten_latest(known.groupBy(*keys).agg(_latest(t.values)), (*keep, *t.key), t.values)
    return out.select(*keep, *t.key, *t.values)


def merge(name: str, staged: DataFrame) -> DataFrame:
    """Any union of staged rows of table ``name`` -> one row per key."""
    t = STAR_TABLES[name]
    if t.kind == "sum":
        return staged.groupBy(*t.key).agg(
            *[F.sum(c).cast(staged.schema[c].dataType).alias(c) for c in t.values])
    if name == "time":
        return staged.groupBy("order_date").agg(F.max("order_time").alias("order_time"))
    return latest_per_key(staged, t.key, t.values)


def finish(name: str, staged: DataFrame) -> DataFrame:
    """Staged rows of table ``name`` -> published columns, amounts and weights as double."""
    d = F.col
    if name == "sales":
        return staged.select("invoice_number", "order_date", "product_code",
                             d("total_amount").cast("double").alias("total_amount"),
                             d("total_weight").cast("double").alias("total_weight"))
    if name == "invoices":
        return staged.select("invoice_number", "crm", "order_date",
                             d("total_amount").cast("double").alias("total_amount"),
                             F.lit(None).cast("double").alias("payment_received"),
                             F.lit(None).cast("double").alias("balance"))
    if name == "logistics":
        return staged.select("invoice_number", "crm", "location",
                             d("total_weight").cast("double").alias("total_weight"))
    if name == "inventory_track":
        return staged.select("product_code", "order_date", "total_quantity")
    if name == "time":
        return staged.select(
            "order_date",
            calendar_day("order_date").alias("day"),
            calendar_month("order_date").alias("month"),
            decode_time("order_time").alias("order_time"),
            calendar_week("order_date").alias("week"),
            calendar_year("order_date").alias("year"))
    if name == "customer":
        return staged.select("crm", d("credit_limit").cast("double").alias("credit_limit"),
                             "customer_name", "location")
    if name == "products":
        return staged.select("product_code", "product_name", d("weight").cast("double").alias("weight"))
    raise KeyError(name)


def build(name: str, lines: DataFrame) -> DataFrame:
    """Table ``name`` from a whole set of lines, in one pass."""
    return finish(name, contribute(name, keyed_lines(lines)))


def contributions(lines: DataFrame, names: tuple[str, ...] = STAR_TABLE_NAMES,
                  by: tuple[str, ...] = (), keep: tuple[str, ...] = ()) -> dict[str, DataFrame]:
    """Staged rows of each table in ``names`` for one batch of lines."""
    keyed = keyed_lines(lines)
    return {n: contribute(n, keyed, by, keep) for n in names}


def staged_schema(name: str) -> T.StructType:
    """Schema of the staged rows of table ``name``."""
    types = dict(DECODED_LINE_FIELDS)
    t = STAR_TABLES[name]
    sums = {"total_amount": STAGED_MONEY, "total_weight": STAGED_WEIGHT, "total_quantity": T.LongType()}
    fields = [T.StructField(c, types[c]) for c in t.key]
    for c in t.values:
        fields.append(T.StructField(c, sums[c] if t.kind == "sum" else types[c]))
    return T.StructType(fields)


# Named operators -------------------------------------------------------------

def fact_sales(lines: DataFrame) -> DataFrame:
    """Amount and weight per invoice, product and order date."""
    return build("sales", lines)


def invoice_totals(lines: DataFrame) -> DataFrame:
    """Amount per invoice, order date and customer, with empty payment columns."""
    return build("invoices", lines)


def shipment_weights(lines: DataFrame) -> DataFrame:
    """Shipped weight per invoice, customer and delivery location."""
    return build("logistics", lines)


def daily_product_units(lines: DataFrame) -> DataFrame:
    """Units sold per product and order date."""
    return build("inventory_track", lines)


def dim_time(lines: DataFrame) -> DataFrame:
    """One row per date with the latest in-range time of day and its calendar parts."""
    return build("time", lines)


def dim_customer(lines: DataFrame) -> DataFrame:
    """Latest attributes per customer id."""
    return build("customer", lines)


def dim_product(lines: DataFrame) -> DataFrame:
    """Latest name and unit weight per product code."""
    return build("products", lines)
