"""Contiguous shards of nearly equal size, cut from one global prefix sum of bytes.

The documents are ordered by (hash of the text, id), which mixes sources and
lays copies of a text side by side.  Range partitions of that order are summed
on their own; a prefix sum over those totals, one row per partition, gives each
document its place in the whole.  The byte at which a document starts decides
its shard, so shards differ by less than one document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dukaflow.llm.common import read_documents, stored

SHARDS = 16


def byte_shards(docs: DataFrame, shards: int = SHARDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with its shard (from 0) and its slot there (from 0, without gaps).

    A document's size is its text's UTF-8 bytes plus one, so empty and null texts
    have a place too.  Columns: ``id_col``, size, text_crc32, shard, slot.  A text
    longer than a whole target leaves the shards inside it empty.  Rows that
    repeat id and text are placed one by one.  Other columns are not read.
    """
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    sizes = docs.select(F.col(id_col).alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"),
                        F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("mix"))
    # Only these few bytes per document are ordered, never the texts.
    ordered = stored(stored(sizes, "shard-sizes").repartitionByRange("mix", "id")
                     .withColumn("part", F.spark_partition_id()), "shard-order")
    inside = Window.partitionBy("part").orderBy("mix", "id", "size").rowsBetween(Window.unboundedPreceding, 0)
    # One row per partition, so these windows stay small however many documents there are.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ordered.groupBy("part").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"))
    parts = parts.select("part", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
                         F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"),
                         F.sum("bytes").over(Window.partitionBy()).alias("total"))
    start = F.col("bytes_before") + F.sum("size").over(inside) - F.col("size")
    placed = (ordered.join(F.broadcast(parts), "part")
              .withColumn("shard", F.floor(start * F.lit(shards) / F.col("total")).cast("int"))
              .withColumn("place", F.col("rows_before") + F.row_number().over(inside) - 1))
    first = placed.groupBy("shard").agg(F.min("place").alias("first"))
    return (placed.join(F.broadcast(first), "shard")
            .select(F.col("id").alias(id_col), "size", "text_crc32", "shard",
                    (F.col("place") - F.col("first")).alias("slot")))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in sixteen shards of nearly equal bytes."""
    return byte_shards(read_documents(spark, tables_dir)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
