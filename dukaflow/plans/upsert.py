"""Merging lines into a "latest" table that is kept in parts by hash of its key.

A merge rewrites the parts that its keys fall into and leaves all others where they
are.  New parts go to a new folder, and the commit says which parts now stand there,
so readers see the table before the merge or after it, and merging a batch again
after a stop changes nothing.
"""

from __future__ import annotations

import json
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dukaflow.operators import star
from dukaflow.sinks.store import TableStore

# Stays as it is for the life of a table.
PARTS = 256


def _places(store: TableStore, table: str) -> dict[int, str]:
    """Folder of each part that has rows."""
    out: dict[int, str] = {}
    for note in map(json.loads, store.notes(f"upsert {table}")):
        out |= {p: f"{store.root}/{table}_parts/{note['folder']}/part={p}" for p in note["parts"]}
    return out


def _read(store: TableStore, table: str, folders: list[str]) -> DataFrame:
    schema = star.staged_schema(table)
    return store.spark.read.schema(schema).parquet(*folders) if folders else store.spark.createDataFrame([], schema)


def upsert_latest(store: TableStore, incoming: DataFrame, table: str = "customer") -> int:
    """Merge a batch of lines into ``table``: the latest line of each key wins.  Returns the number of parts rewritten."""
    key, writer = star.STAR_TABLES[table].key, f"upsert {table}"
    part = F.pmod(F.xxhash64(*key), F.lit(PARTS)).cast("int")
    new = star.contributions(incoming, (table,))[table].persist(StorageLevel.MEMORY_AND_DISK)
    try:
        touched = sorted(r[0] for r in new.select(part).distinct().collect())
        if touched:
            places, folder = _places(store, table), uuid.uuid4().hex
            old = _read(store, table, [places[p] for p in touched if p in places])
            (star.merge(table, old.unionByName(new)).withColumn("part", part).repartition("part")
             .write.partitionBy("part").parquet(f"{store.root}/{table}_parts/{folder}"))
            store.append({}, store.next_batch_id(writer), writer, note=json.dumps({"folder": folder, "parts": touched}))
    finally:
        new.unpersist()
    return len(touched)


def read_latest(store: TableStore, table: str = "customer") -> DataFrame:
    """The whole table with its published columns."""
    return star.finish(table, _read(store, table, list(_places(store, table).values())))
