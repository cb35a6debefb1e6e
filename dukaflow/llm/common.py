"""What the corpus operators share: reading tables, storing intermediate results, words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dukaflow.session import new_run_dir

# Spark then deletes a query's shuffle files as soon as the query ends.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

ROW_KEY = "_row_key"

# White space is these ASCII characters only; a word is a run of anything else.
SPACE = r"\x20\x09-\x0D"
WORD = f"[^{SPACE}]+"


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to the cluster's shared folder and read back.

    This cuts the lineage: a lost executor costs the tasks it was running, not
    the stages before the write.  Later readers all see the same rows, also
    when a column came from a partition number.  The shuffles that made the rows
    are of no more use, so their disk space is freed.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, job)
    before = spark.conf.get(FREE_SHUFFLES, "false")
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def keyed(df: DataFrame, job: str) -> DataFrame:
    """``df``, stored with a unique number ``ROW_KEY`` for every row, which tells rows apart when ids do not."""
    return stored(df.withColumn(ROW_KEY, F.monotonically_increasing_id()), job)


def word_count(text: Column) -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def unit_draw(*keys: Column) -> Column:
    """A number in [0, 1) that depends on the keys alone, so that reruns draw alike."""
    return F.pmod(F.xxhash64(*keys), F.lit(1 << 52)) / F.lit(float(1 << 52))
