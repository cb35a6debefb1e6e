"""Whole invoices and orders: documents for billing, and credit decisions."""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dukaflow.functions import invoice_label
from dukaflow.operators.star import STAR_TABLES, keyed_lines

ENTRY = ("product_code", "product_name", "quantity", "price", "total_price")
DECISIONS = "order_id long, crm string, placed_at timestamp, amount decimal(38,2), open_amount decimal(38,2), accepted boolean"


def invoice_documents(lines: DataFrame) -> DataFrame:
    """One document per invoice and customer: its latest customer details, all its lines in order, and totals.

    Lines without a readable invoice number belong to no document.
    """
    latest = F.max(F.struct(*STAR_TABLES["customer"].values)).alias("latest")
    grouped = keyed_lines(lines).filter("invoice_number is not null").groupBy("invoice_number", "crm").agg(
        F.min("order_date").alias("invoice_date"), latest, F.array_sort(F.collect_list(F.struct(*ENTRY))).alias("lines"),
        F.sum("total_price").cast("double").alias("total_amount"), F.sum("total_weight").cast("double").alias("total_weight"))
    return grouped.select("invoice_number", "crm", invoice_label("invoice_number").alias("invoice_label"), "invoice_date",
                          "latest.customer_name", "latest.location", "latest.credit_limit", "lines", "total_amount", "total_weight")


def _decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decisions for orders that come sorted by customer and time; only the current customer's total is kept."""
    customer, taken = None, Decimal(0)
    for batch in batches:
        opened, accepted = [], []
        for crm, amount, limit in zip(*(batch[c].to_pylist() for c in ("crm", "amount", "credit_limit"))):
            if crm != customer:
                customer, taken = crm, Decimal(0)
            opened.append(taken)
            # An order without any price asks for nothing.
            accepted.append(None if limit is None else taken + (amount or 0) <= limit)
            if accepted[-1]:
                taken += amount or 0
        yield pa.RecordBatch.from_arrays(
            [batch["order_id"], batch["crm"], batch["placed_at"], batch["amount"], pa.array(opened, pa.decimal128(38, 2)),
             pa.array(accepted, pa.bool_())], ["order_id", "crm", "placed_at", "amount", "open_amount", "accepted"])


def check_order_credit(enriched: DataFrame) -> DataFrame:
    """Whether each order fits its customer's credit limit next to those accepted before it.

    ``enriched`` are priced request lines.  A refused order uses up no credit, so
    each decision depends on all earlier ones of its customer: they are made in one
    pass over the customer's orders in order of time, and customers side by side.
    """
    kept = enriched.filter("quantity is not null and ordered_at is not null")
    placed = kept.groupBy("order_id", "crm").agg(
        F.min("ordered_at").alias("placed_at"), F.sum("total_price").cast("decimal(38,2)").alias("amount"),
        F.first("credit_limit").alias("credit_limit"))
    decided = (placed.repartition("crm").sortWithinPartitions("crm", "placed_at", "order_id").mapInArrow(_decide, DECISIONS))
    return decided.withColumns({c: F.col(c).cast("double") for c in ("amount", "open_amount")})
