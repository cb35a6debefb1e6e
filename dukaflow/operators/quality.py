"""Data-quality checks over transaction lines, catalogs and the star tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dukaflow.functions import MICROS_PER_DAY, exact_product, invoice_key
from dukaflow.operators.changes import LINE_COLUMNS
from dukaflow.operators.star import keyed_lines

# Rules every transaction line should satisfy, in report order.
LINE_RULES = ("crm missing", "invoice unreadable", "date missing", "time out of range",
              "product missing", "quantity not positive", "amount mismatch")


def _rule_tests() -> list[Column]:
    t = F.col("order_time")
    q, p, tp = F.col("quantity"), F.col("price"), F.col("total_price")
    return [
        F.col("crm").isNull() | F.col("crm").rlike(r"^\s*$"),
        invoice_key("invoice_number").isNull(),
        F.col("order_date").isNull(),
        t.isNull() | (t < 0) | (t >= MICROS_PER_DAY),
        F.col("product_code").isNull(),
        q.isNull() | (q < 1),
        q.isNotNull() & p.isNotNull() & tp.isNotNull() & (tp != exact_product(q, p)),
    ]


def line_failures(lines: DataFrame) -> DataFrame:
    """Lines failing at least one rule, with the list of rules they fail."""
    failed = F.filter(F.array(*[F.when(test, F.lit(name)) for name, test in zip(LINE_RULES, _rule_tests())]),
                      lambda x: x.isNotNull())
    return lines.select(*LINE_COLUMNS, failed.alias("failed_rules")).filter(F.size("failed_rules") > 0)


def validate_lines(lines: DataFrame) -> DataFrame:
    """Number of failing lines per rule, every rule present (one pass over the lines)."""
    counts = lines.agg(*[F.count(F.when(test, F.lit(1))).alias(f"r{i}")
                         for i, test in enumerate(_rule_tests())])
    pairs = ", ".join(f"'{name}', r{i}" for i, name in enumerate(LINE_RULES))
    return counts.selectExpr(f"stack({len(LINE_RULES)}, {pairs}) AS (rule, failing)").select(
        "rule", F.col("failing").cast("long").alias("failing"))


def counted_lines(lines: DataFrame) -> DataFrame:
    """Each distinct line once, with the number of its ``copies``; nulls equal nulls.

    Hardly any line has a copy, so counting ahead of the shuffle would only hold
    nearly every line of a task in memory.  Equal lines are brought together first.
    """
    return lines.repartition(*LINE_COLUMNS).groupBy(*LINE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def duplicate_lines(lines: DataFrame) -> DataFrame:
    """Groups of lines equal in all 14 columns that hold more than one row."""
    return counted_lines(lines).filter(F.col("copies") > 1).select(
        "invoice_number", "order_date", "order_time", "product_code", "quantity", "copies")


def price_mismatches(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Lines whose price, weight or totals disagree with the product catalog.

    The catalog is a fixed-size list (thousands of rows that do not grow with
    the lines), so it is broadcast and the lines are never shuffled.
    """
    cat = F.broadcast(products.select("product_code", F.col("price").alias("catalog_price"),
                                      F.col("weight").alias("catalog_weight")))
    joined = lines.join(cat, "product_code")

    def differs(a: Column, b: Column) -> Column:
        return F.coalesce(a != b, F.lit(False))

    bad = (differs(F.col("price"), F.col("catalog_price"))
           | differs(F.col("weight"), F.col("catalog_weight"))
           | differs(F.col("total_price"), exact_product("quantity", "price"))
           | differs(F.col("total_weight"), exact_product("quantity", "weight")))
    return joined.filter(bad).select("product_code", "invoice_number", "order_date", "price", "catalog_price",
                                     "weight", "catalog_weight")


def catalog_check(catalog: DataFrame, name: str, key: str) -> DataFrame:
    """Entries, incomplete entries and duplicated key values of one catalog."""
    incomplete = F.count(F.when(F.greatest(*[F.col(c).isNull() for c in catalog.columns]), F.lit(1)))
    totals = catalog.agg(F.count(F.lit(1)).alias("entries"), incomplete.alias("incomplete"))
    dups = catalog.groupBy(key).count().filter(F.col("count") > 1).agg(
        F.count(F.lit(1)).alias("duplicate_keys"))
    return totals.select(F.lit(name).alias("catalog"), F.col("entries").cast("long"),
                         F.col("incomplete").cast("long"),
                         dups.select(F.col("duplicate_keys").cast("long")).scalar().alias("duplicate_keys"))


def catalog_scan(products: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per catalog with its entry count, incomplete rows and duplicated keys."""
    return catalog_check(products, "products", "product_code").unionByName(
        catalog_check(customers, "customers", "crm"))


def _sum_mismatches(left: DataFrame, right: DataFrame, keys: list[str], value: str) -> Column:
    """Number of keys that stand in one table only or whose sums of ``value`` differ; null keys are keys like others."""
    sides = left.select(*keys, F.lit(0).alias("side"), F.col(value).alias("v")).unionByName(
        right.select(*keys, F.lit(1).alias("side"), F.col(value).alias("v")))

    def of(side: int) -> Column:
        return F.when(F.col("side") == side, F.col("v"))

    sums = sides.groupBy(*keys).agg(F.sum(of(0)).alias("a"), F.sum(of(1)).alias("b"), F.count_distinct("side").alias("sides"))
    return sums.filter((F.col("sides") < 2) | ~F.col("a").eqNullSafe(F.col("b"))).agg(F.count(F.lit(1))).scalar()


def _orphans(facts: DataFrame, dim: DataFrame, key: str) -> Column:
    return facts.join(dim.select(key), key, "left_anti").agg(F.count(F.lit(1))).scalar()


def star_consistency(staged: dict[str, DataFrame], lines: DataFrame) -> DataFrame:
    """Checks that the star tables agree with each other and with the lines.

    ``staged`` holds the staged (exact decimal) sales, invoices, logistics and
    inventory_track tables and the customer, time and products dimensions.
    """
    keyed = keyed_lines(lines)
    sales, invoices = staged["sales"], staged["invoices"]
    checks = [
        ("amount sales vs invoices",
         _sum_mismatches(sales, invoices, ["invoice_number", "order_date"], "total_amount")),
        ("weight sales vs logistics",
         _sum_mismatches(sales, staged["logistics"], ["invoice_number"], "total_weight")),
        ("units vs lines",
         _sum_mismatches(staged["inventory_track"].withColumnRenamed("total_quantity", "q"),
                         keyed.withColumnRenamed("quantity", "q"), ["product_code", "order_date"], "q")),
        ("fact without product", _orphans(sales, staged["products"], "product_code")),
        ("fact without date", _orphans(sales, staged["time"], "order_date")),
        ("invoice without customer", _orphans(invoices, staged["customer"], "crm")),
    ]
    spark = lines.sparkSession
    frame = spark.range(1)
    rows = [frame.select(F.lit(name).alias("check_name"), value.cast("long").alias("violations"))
            for name, value in checks]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out
