"""Sales reports over transaction lines.

All of them are grouped sums or counts with partial (map-side) aggregation,
so a customer or a day that holds a large share of the lines is combined
inside each task before anything is shuffled.  Exact sums are decimal and
reported as double.  Top-k reports rank with a distributed ``orderBy +
limit`` (each task keeps its own k best) and number only the final k rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dukaflow.functions import calendar_month, calendar_week, calendar_year, invoice_key, invoice_label
from dukaflow.operators.star import ORDER_COLUMNS, keyed_lines, latest_per_key


def _amount(c: str = "total_price") -> Column:
    return F.sum(c).cast("double")


def _invoices() -> Column:
    return F.count_distinct(invoice_key("invoice_number")).cast("long")


def _lines() -> Column:
    return F.count(F.lit(1)).cast("long")


def invoice_count(lines: DataFrame) -> DataFrame:
    """Distinct invoice labels as stored, and the greatest invoice key (0 when none)."""
    return lines.agg(F.count_distinct("invoice_number").cast("long").alias("invoice_count"),
                     F.coalesce(F.max(invoice_key("invoice_number")), F.lit(0)).cast("long")
                     .alias("max_invoice_key"))


def invoice_keys(lines: DataFrame) -> DataFrame:
    """Every distinct invoice label with its integer key (null when it is not a label)."""
    return (lines.filter(F.col("invoice_number").isNotNull()).select("invoice_number").distinct()
            .select("invoice_number", invoice_key("invoice_number").alias("invoice_key")))


def invoice_labels(lines: DataFrame) -> DataFrame:
    """Every distinct invoice key with its canonical label."""
    keys = lines.select(invoice_key("invoice_number").alias("invoice_key")).filter(
        F.col("invoice_key").isNotNull()).distinct()
    return keys.select("invoice_key", invoice_label("invoice_key").alias("invoice_label"))


def daily_revenue(lines: DataFrame) -> DataFrame:
    """Amount, distinct invoices and lines per order date."""
    return (lines.filter(F.col("order_date").isNotNull()).groupBy("order_date")
            .agg(_amount().alias("amount"), _invoices().alias("invoices"), _lines().alias("lines")))


def weekly_product_units(lines: DataFrame) -> DataFrame:
    """Units per calendar year, ISO week and product (2024-12-30 falls in (2024, 1))."""
    return (lines.filter(F.col("order_date").isNotNull() & F.col("product_code").isNotNull())
            .groupBy(calendar_year("order_date").alias("year"), calendar_week("order_date").alias("week"),
                     "product_code")
            .agg(F.sum("quantity").cast("long").alias("units")))


def monthly_sales_by_location(lines: DataFrame) -> DataFrame:
    """Amount, weight and lines per calendar month and delivery location."""
    return (lines.filter(F.col("order_date").isNotNull())
            .groupBy(calendar_year("order_date").alias("year"), calendar_month("order_date").alias("month"),
                     "location")
            .agg(_amount().alias("amount"), _amount("total_weight").alias("weight"), _lines().alias("lines")))


def customer_invoice_summary(lines: DataFrame) -> DataFrame:
    """Per customer: invoices, lines, amount, first and last order dates."""
    return (lines.filter(F.col("crm").isNotNull()).groupBy("crm")
            .agg(_invoices().alias("invoices"), _lines().alias("lines"), _amount().alias("amount"),
                 F.min("order_date").alias("first_date"), F.max("order_date").alias("last_date")))


def customer_daily_amounts(lines: DataFrame) -> DataFrame:
    """Amount, units and lines per customer and day."""
    return (lines.filter(F.col("crm").isNotNull() & F.col("order_date").isNotNull())
            .groupBy("crm", "order_date")
            .agg(_amount().alias("amount"), F.sum("quantity").cast("long").alias("units"),
                 _lines().alias("lines")))


def _top(totals: DataFrame, key: str, k: int, extra: list[str]) -> DataFrame:
    best = totals.filter(F.col("_exact").isNotNull()).orderBy(F.col("_exact").desc(), F.col(key).asc()).limit(k)
    w = Window.orderBy(F.col("_exact").desc(), F.col(key).asc())
    return best.select(F.row_number().over(w).cast("int").alias("rank"), key,
                       F.col("_exact").cast("double").alias("amount"), *extra)


def top_products_by_amount(lines: DataFrame, k: int = 10) -> DataFrame:
    """The k products with the highest sales amount, ties by product code."""
    totals = (lines.filter(F.col("product_code").isNotNull()).groupBy("product_code")
              .agg(F.sum("total_price").alias("_exact")))
    return _top(totals, "product_code", k, [])


def top_customers_by_amount(lines: DataFrame, k: int = 10) -> DataFrame:
    """The k customers with the highest invoiced amount, ties by crm."""
    totals = (lines.filter(F.col("crm").isNotNull()).groupBy("crm")
              .agg(F.sum("total_price").alias("_exact"), _invoices().alias("invoices")))
    return _top(totals, "crm", k, ["invoices"])


def sales_by_product(lines: DataFrame) -> DataFrame:
    """Amount, weight and units per product, named as the product dimension names it.

    The dimension's "latest" row and the sums share the grouping key, so both
    come out of one aggregation instead of an aggregation plus a join.
    """
    keyed = keyed_lines(lines).filter(F.col("product_code").isNotNull())
    latest = F.max(F.struct(*[F.col(c) for c in ORDER_COLUMNS], "product_name", "weight"))
    return keyed.groupBy("product_code").agg(
        latest["product_name"].alias("product_name"), _amount().alias("amount"),
        _amount("total_weight").alias("weight"), F.sum("quantity").cast("long").alias("units"))


def customer_moves(lines: DataFrame) -> DataFrame:
    """Customers seen at two or more locations, with the location the dimension keeps.

    ``first_date_of_latest`` is the first order date on which the customer's
    kept location appears.
    """
    keyed = keyed_lines(lines).filter(F.col("crm").isNotNull())
    per_location = keyed.groupBy("crm", "location").agg(F.min("order_date").alias("first_date"))
    counts = (per_location.filter(F.col("location").isNotNull()).groupBy("crm")
              .agg(F.count(F.lit(1)).cast("long").alias("locations"))
              .filter(F.col("locations") >= 2))
    latest = latest_per_key(keyed, ("crm",), ORDER_COLUMNS + ("customer_name", "credit_limit", "location"))
    kept = counts.join(latest.select("crm", F.col("location").alias("latest_location")), "crm")
    first = per_location.filter(F.col("location").isNotNull()).select(
        "crm", F.col("location").alias("latest_location"), F.col("first_date").alias("first_date_of_latest"))
    return kept.join(first, ["crm", "latest_location"], "left").select(
        "crm", "locations", "latest_location", "first_date_of_latest")


def invoice_date_splits(lines: DataFrame) -> DataFrame:
    """Invoices whose lines fall on two or more order dates."""
    keyed = lines.select(invoice_key("invoice_number").alias("invoice_number"), "order_date").filter(
        F.col("invoice_number").isNotNull() & F.col("order_date").isNotNull())
    return (keyed.groupBy("invoice_number")
            .agg(F.min("order_date").alias("first_date"), F.max("order_date").alias("last_date"),
                 F.count_distinct("order_date").cast("long").alias("dates"), _lines().alias("lines"))
            .filter(F.col("dates") >= 2))


def invoice_number_collisions(lines: DataFrame, max_days: int = 1) -> DataFrame:
    """Invoice keys used by more than one customer, or on dates more than ``max_days`` apart.

    Numbering new invoices by counting existing ones hands out a number again
    after a gap; such reuse shows as one key with several customers or dates
    far apart.
    """
    keyed = lines.select(invoice_key("invoice_number").alias("invoice_number"), "crm", "order_date").filter(
        F.col("invoice_number").isNotNull())
    per_invoice = keyed.groupBy("invoice_number").agg(
        F.count_distinct("crm").cast("long").alias("customers"),
        F.min("order_date").alias("first_date"), F.max("order_date").alias("last_date"),
        _lines().alias("lines"))
    spread = F.datediff("last_date", "first_date")
    return per_invoice.filter((F.col("customers") > 1) | (spread > max_days))


def invoice_amounts(lines: DataFrame) -> DataFrame:
    """Exact amount per invoice key; invoices with no amount are left out."""
    return (lines.select(invoice_key("invoice_number").alias("k"), "total_price")
            .filter(F.col("k").isNotNull()).groupBy("k")
            .agg(F.sum("total_price").alias("amount")).filter(F.col("amount").isNotNull()))


def customer_history(lines: DataFrame) -> DataFrame:
    """Every delivery location and credit limit that a customer had, with the dates between which it held.

    A day counts with its latest line.  ``valid_to`` is null for what still holds.
    """
    dated = keyed_lines(lines).filter(F.col("order_date").isNotNull())
    days = latest_per_key(dated, ("crm", "order_date"),
                          ("order_time", "invoice_number", "customer_name", "credit_limit", "location"))
    # A customer has at most one row per calendar day here.
    in_time = Window.partitionBy("crm").orderBy("order_date")
    held = F.struct("location", "credit_limit")
    changes = days.withColumn("_before", F.lag(held).over(in_time)).filter(~F.col("_before").eqNullSafe(held))
    return changes.select("crm", F.col("order_date").alias("valid_from"),
                          F.date_sub(F.lead("order_date").over(in_time), 1).alias("valid_to"),
                          "location", F.col("credit_limit").cast("double").alias("credit_limit"))


def products_bought_together(lines: DataFrame) -> DataFrame:
    """Per two products that share an invoice: how many they share, and how far that exceeds chance (lift)."""
    held = (lines.select(invoice_key("invoice_number").alias("invoice"), "product_code")
            .filter(F.col("invoice").isNotNull() & F.col("product_code").isNotNull()).distinct())
    a, b = (held.withColumnRenamed("product_code", f"product_{x}") for x in "ab")
    pairs = (a.join(b, "invoice").filter("product_a < product_b").groupBy("product_a", "product_b")
             .agg(_lines().alias("invoices")))
    sold = held.groupBy("product_code").agg(_lines().alias("n"))
    total = held.agg(F.count_distinct("invoice")).scalar()
    for x in "ab":
        pairs = pairs.join(sold.select(F.col("product_code").alias(f"product_{x}"), F.col("n").alias(f"_{x}")), f"product_{x}")
    lift = F.col("invoices").cast("double") * total / (F.col("_a").cast("double") * F.col("_b"))
    return pairs.select("product_a", "product_b", "invoices", lift.alias("lift"))
