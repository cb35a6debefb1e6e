"""Exact deduplication of documents that stays even when one text fills a third of the corpus.

Equal texts are combined three times, and every time the whole normalised text
is part of the key, so a digest never decides alone:

1. locally: each task keeps one row per text it has read, with a count;
2. by salt: rows meet in groups of (digest, salt, text), where the salt comes
   from the task that read them, so the copies of a frequent text spread over
   ``SALTS`` tasks;
3. globally: the salt winners, at most ``SALTS`` per text, are combined.

The surviving id and the group's size then go back to every document by the
text's SHA-256.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dukaflow.llm.common import ROW_KEY, SPACE, keyed, read_documents, stored

SALTS = 16


def normalized_text(text: Column) -> Column:
    """The text with each run of white space as one blank; null counts as empty."""
    # Lone blanks already are what they should be, so the pattern passes them over.
    return F.regexp_replace(F.coalesce(text, F.lit("")), f"[{SPACE}]{{2,}}|[\\x09-\\x0D]", " ")


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int = SALTS,
                carried: Sequence[str] = ()) -> DataFrame:
    """One row per document: the copy that stays and how many copies there are.

    Columns: ``id_col``, keep_id (the smallest id among equal texts), group_size,
    kept, text_sha256.  Null texts equal empty ones.  Null ids never win over
    others; a group whose ids are all null keeps them.  Rows that repeat both id
    and text are counted each, and are kept or dropped together.  Columns
    named in ``carried`` come along; others of ``docs`` are not read.
    """
    texts = docs.select(F.col(id_col).alias("id"), normalized_text(F.col(text_col)).alias("content"), *carried)
    texts = texts.withColumn("digest", F.sha2("content", 256))
    by_salt = (texts.withColumn("salt", F.spark_partition_id() % salts)
               .groupBy("digest", "salt", "content").agg(F.min("id").alias("keep_id"), F.count(F.lit(1)).alias("n")))
    winners = (by_salt.groupBy("digest", "content").agg(F.min("keep_id").alias("keep_id"), F.sum("n").alias("n"))
               .select("digest", "keep_id", "n"))
    return (texts.select("id", "digest", *carried).join(winners, "digest")
            .select(F.col("id").alias(id_col), "keep_id", F.col("n").alias("group_size"),
                    F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), F.col("digest").alias("text_sha256"), *carried))


def without_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of those with equal texts, that with the smallest id, with all its columns.

    Ids may be null or repeated: of rows that share the smallest id, one stays.
    """
    rows = keyed(docs, "copies-rows")
    # Stored, so that the shuffled texts are gone before the documents are shuffled once more.
    stays = stored(copy_groups(rows, id_col, text_col, carried=[ROW_KEY]).filter("kept")
                   .groupBy("text_sha256").agg(F.min(ROW_KEY).alias(ROW_KEY)).select(ROW_KEY), "stays")
    return rows.join(stays, ROW_KEY, "left_semi").select(*docs.columns)


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents repeat another one's text, over the whole documents table."""
    return copy_groups(read_documents(spark, tables_dir))


#: The same result over a view ``documents``.
DOCUMENT_COPIES_SQL = r"""
WITH t AS (
  SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
  FROM documents)
SELECT doc_id, min(doc_id) OVER g AS keep_id, count(*) OVER g AS group_size,
       doc_id = min(doc_id) OVER g AS kept, text_sha256
FROM t WINDOW g AS (PARTITION BY text_sha256)
"""
