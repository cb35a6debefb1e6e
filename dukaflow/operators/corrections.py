"""The star tables from lines that may be taken back.

A line carries a ``sign``: 1 when it is added, -1 when it is taken back.  Sums of
signed values are additive, so they stay right in any order.  Beside each sum stands
how many values it holds, and how many lines the row has: without lines a row
disappears, and without values its sum is null.

A maximum can't take a value back.  The "latest" tables therefore keep every
candidate with the number of its lines, and choose among those that have any left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dukaflow.operators import star
from dukaflow.operators.changes import INSERT_OPS, line_columns, parse_envelopes
from dukaflow.schemas import LINE_JSON_SCHEMA

# The column of a line that each sum adds up.
SUMMED = {"total_amount": "total_price", "total_weight": "total_weight", "total_quantity": "quantity"}
# A line without one of these belongs to no invoice line that could be found again.
LINE_KEYS = ("crm", "invoice_number", "order_date", "product_code")


def change_events(envelopes: DataFrame) -> DataFrame:
    """Envelopes of the transaction table, and undecodable ones: position, value, op, row images and reason.

    ``reason`` says why an event can't be applied and is null otherwise.
    Tombstones and events of other tables give no row.  Decoding is most of the
    work here: keep the result where both functions below are to read it.
    """
    env = parse_envelopes(envelopes, keep=("partition", "offset", "value"), image=LINE_JSON_SCHEMA)
    op = F.col("op")
    reason = (F.when(~F.col("is_object"), "not a JSON object")
              .when(op.isNull() | ~op.isin("u", "d", *INSERT_OPS), "unknown operation")
              .when(op.isin("u", "d") & F.col("before").isNull(), "no row before the change")
              .when(op.isin("u", *INSERT_OPS) & F.col("after").isNull(), "no row after the change"))
    return (env.filter(~F.col("tombstone") & (~F.col("is_object") | (F.col("source.table") == "transactions")))
            .select("partition", "offset", F.col("value").cast("string").alias("value"), "op", "before", "after",
                    reason.alias("reason")))


def signed_lines(events: DataFrame) -> DataFrame:
    """What change events do to the lines.

    An insert or snapshot read adds its new row image, a delete takes its old one
    back, an update does both.
    """
    def image(name: str, sign: int) -> Column:
        return F.struct(F.lit(sign).alias("sign"), *line_columns(F.col(name)))

    op = F.col("op")
    return usable(events.filter("reason is null").select(
        F.inline(F.when(op == "u", F.array(image("before", -1), image("after", 1)))
                 .when(op == "d", F.array(image("before", -1)))
                 .otherwise(F.array(image("after", 1))))))


def unapplied(events: DataFrame) -> DataFrame:
    """Events that can't be applied, each with its reason."""
    return events.filter("reason is not null").select("partition", "offset", "value", "reason")


def usable(lines: DataFrame) -> DataFrame:
    """Lines that have all of ``LINE_KEYS``."""
    return lines.dropna(subset=list(LINE_KEYS))


def _groups(name: str) -> tuple[str, ...]:
    t = star.STAR_TABLES[name]
    return t.key if t.kind == "sum" else (*t.key, *(c for c in t.values if c not in t.key))


def contribute(name: str, lines: DataFrame) -> DataFrame:
    """One batch of signed lines -> what it adds to table ``name``, by key or, for a "latest" table, by candidate."""
    lines = star.keyed_lines(lines)
    t, sign = star.STAR_TABLES[name], F.col("sign")
    out = [F.sum(sign).cast("long").alias("lines")]
    for c in t.values if t.kind == "sum" else ():
        value = F.col(SUMMED[c])
        out += [F.sum(F.when(sign > 0, value).otherwise(-value)).cast(star.staged_schema(name)[c].dataType).alias(c),
                F.sum(F.when(value.isNotNull(), sign)).cast("long").alias(f"{c}_values")]
    return lines.groupBy(*_groups(name)).agg(*out)


def merge(name: str, staged: DataFrame) -> DataFrame:
    """Any union of contributions -> one row per key or candidate, in the same columns."""
    groups = _groups(name)
    return staged.groupBy(*groups).agg(*[F.sum(c).cast(staged.schema[c].dataType).alias(c)
                                         for c in staged.columns if c not in groups]).select(*staged.columns)


def current(name: str, staged: DataFrame) -> DataFrame:
    """Contributions -> the rows of table ``name`` that lines are left for, as ``star.finish`` takes them."""
    t, left = star.STAR_TABLES[name], merge(name, staged).filter("lines > 0")
    if t.kind == "sum":
        return left.select(*t.key, *[F.when(F.col(f"{c}_values") > 0, F.col(c)).alias(c) for c in t.values])
    return star.latest_per_key(left, t.key, t.values)


def staged_schema(name: str) -> T.StructType:
    """Schema of the contributions to table ``name``."""
    types = {f.name: f.dataType for f in star.staged_schema(name)}
    out = T.StructType([T.StructField(c, types[c]) for c in _groups(name)]).add("lines", T.LongType())
    for c in star.STAR_TABLES[name].values if star.STAR_TABLES[name].kind == "sum" else ():
        out = out.add(c, types[c]).add(f"{c}_values", T.LongType())
    return out
