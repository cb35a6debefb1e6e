"""Staging tables of the star schema in a ``TableStore``.

The store holds staged contributions (see ``operators.star``): a batch build
replaces each table with one contribution of all lines, a stream or backfill
appends one contribution per micro-batch or chunk.  Reading merges whatever
contributions are there, so every way of building gives the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dukaflow.operators import star
from dukaflow.sinks.store import TableStore

REJECTED = "rejected"
REJECTED_SCHEMA = T.StructType([
    T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
    T.StructField("value", T.StringType()), T.StructField("reason", T.StringType()),
])


def build_staging(store: TableStore, lines: DataFrame,
                  names: tuple[str, ...] = star.STAR_TABLE_NAMES) -> str:
    """Replace the staging tables with their build over ``lines``, in one commit."""
    return store.replace(star.contributions(lines, names), note="batch build")


def stage_batch(store: TableStore, lines: DataFrame, batch_id: int, writer: str,
                names: tuple[str, ...] = star.STAR_TABLE_NAMES,
                extra: dict[str, DataFrame] | None = None, note: str = "",
                by: tuple[str, ...] = ()) -> str | None:
    """Append one batch's contributions (and ``extra`` tables) in one commit; None for a replayed batch.

    ``by`` splits the batch into chunks that contribute separately (see ``star.contribute``).
    """
    tables = star.contributions(lines, names, by)
    tables.update(extra or {})
    return store.append(tables, batch_id, writer, note=note)


def read_staged(store: TableStore, name: str) -> DataFrame:
    """Merged staged rows of table ``name`` (exact decimals, ordering values kept)."""
    return star.merge(name, store.read(name, star.staged_schema(name)))


def read_staging(store: TableStore, name: str) -> DataFrame:
    """Staging table ``name`` with its published columns and types."""
    return star.finish(name, read_staged(store, name))


def staging_scan(store: TableStore, name: str) -> DataFrame:
    """Reads one whole staging table (the rejected-message table reads as stored)."""
    if name == REJECTED:
        return store.read(REJECTED, REJECTED_SCHEMA)
    return read_staging(store, name)


def row_counts(frames: dict[str, DataFrame]) -> DataFrame:
    """One row per table with its row count, as one lazily evaluated DataFrame."""
    parts = [df.agg(F.count(F.lit(1)).cast("long").alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count") for name, df in frames.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def staging_counts(store: TableStore, names: tuple[str, ...] = star.STAR_TABLE_NAMES) -> DataFrame:
    return row_counts({n: staging_scan(store, n) for n in names})


def create_staging_tables(store: TableStore, names: tuple[str, ...] = star.STAR_TABLE_NAMES) -> list[str]:
    """Create the staging tables (and the rejected-message table) that do not exist yet, empty."""
    missing = [n for n in (*names, REJECTED) if not store.exists(n)]
    store.create({n: REJECTED_SCHEMA if n == REJECTED else star.staged_schema(n) for n in missing})
    return missing


def compact_staging(store: TableStore, names: tuple[str, ...] = star.STAR_TABLE_NAMES) -> str:
    """Replace each staging table by its merged rows, in one commit.

    A long-running stream appends one contribution per micro-batch; compacting
    keeps reads to one folder per table.  Batch ids stay in the log, so a later
    replay of an old micro-batch is still recognised and skipped.
    """
    return store.replace({n: read_staged(store, n) for n in names}, note="compact")
