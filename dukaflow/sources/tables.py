"""Batch readers for the input tables.

Tables live in a folder as ``<name>.parquet`` (a file or a folder of files).
Reads always go through the declared schema, so a column that drifts in type
fails loudly instead of changing the results, and only the columns a plan uses
are read (Parquet column pruning and filter pushdown still apply).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dukaflow.schemas import CUSTOMER_CATALOG, INPUT_TABLES, PRODUCT_CATALOG, TableSpec


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Read one Parquet table at ``path`` with the declared schema of ``spec``."""
    return spark.read.schema(spec.schema).parquet(path)


def read_input(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read input table ``name`` from ``tables_dir`` with its declared schema."""
    return read_table(spark, table_path(tables_dir, name), INPUT_TABLES[name])


def read_catalogs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The product and customer catalogs as typed tables (products, customers)."""
    return (read_table(spark, table_path(tables_dir, PRODUCT_CATALOG.name), PRODUCT_CATALOG),
            read_table(spark, table_path(tables_dir, CUSTOMER_CATALOG.name), CUSTOMER_CATALOG))


# An input of fewer partitions than this is small, or stored as few large row groups.
FEW_PARTITIONS = 8


def scan_parallel(df: DataFrame) -> DataFrame:
    """Spread a scan of a few tasks over the cluster before heavy per-row work.

    A table stored as one large row group is scanned by a single task; JSON
    decoding of such a table would then run on one core.  Larger inputs are
    never shuffled for it, however many cores there are.
    """
    if df.rdd.getNumPartitions() >= FEW_PARTITIONS:
        return df
    return df.repartition(max(FEW_PARTITIONS, df.sparkSession.sparkContext.defaultParallelism))
