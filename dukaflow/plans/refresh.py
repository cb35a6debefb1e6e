"""Warehouse refresh that writes only rows that are new or different.

A warehouse table is a series of writes: each holds the rows that changed, with the
number of the refresh that wrote them, and a key's latest row counts.  Rows that the
warehouse rejects stand among them with the column that failed, so a row that becomes
invalid replaces its valid version, and the other way round.

A refresh looks at what was staged since the last one.  Only the keys found there can
have changed: their staged rows are merged and compared with the warehouse's.  What a
refresh has seen is noted in the same commit as its rows, so after a stop at any
point the next one starts from the right place.
"""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dukaflow.operators import star
from dukaflow.schemas import WAREHOUSE_TABLES, TableSpec
from dukaflow.sinks.store import TableStore
from dukaflow.sinks.warehouse import conform_schema

WRITER = "refresh"
COUNTS = ("inserted", "updated", "deleted", "unchanged")


def _same_keys(left: str, right: str, keys: tuple[str, ...]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(f"{left}.{k}").eqNullSafe(F.col(f"{right}.{k}"))
    return cond


def _touched(rows: DataFrame, changed: DataFrame | None, keys: tuple[str, ...]) -> DataFrame:
    """Rows whose key is in ``changed``; null keys equal null keys."""
    if changed is None:
        return rows
    return rows.alias("l").join(changed.alias("r"), _same_keys("l", "r", keys), "left_semi")


def _row(spec: TableSpec) -> Column:
    return F.struct(*[c for c in spec.columns if c not in spec.key], "failed_column")


def _commit_of(store: TableStore, name: str, path: str) -> str:
    return path.removeprefix(store.folder(name, ""))


def _differences(staging: TableStore, warehouse: TableStore, name: str, since: str) -> DataFrame:
    """Keys whose warehouse row has to change, with the row as it is (``old``) and as it should be (``new``)."""
    spec, schema = WAREHOUSE_TABLES[name], star.staged_schema(name)
    staged, keys = staging.read(name, schema), spec.key
    changed = None
    if since:
        # Folders are named by their commits, which are in order of time.
        fresh = [p for p in staging.paths(name) if _commit_of(staging, name, p) > since]
        reader = staging.spark.read.schema(schema).format(staging.file_format).options(**staging.options)
        changed = reader.load(fresh).select(*keys).distinct() if fresh else staging.spark.createDataFrame([], schema).select(*keys)
    rows = star.finish(name, star.merge(name, _touched(staged, changed, keys)))
    new = conform_schema(rows, spec).select(*keys, _row(spec).alias("new"))
    if not warehouse.exists(spec.name):
        return new.withColumn("old", F.lit(None).cast(new.schema["new"].dataType))
    log = _touched(warehouse.read(spec.name), changed, keys).select(*keys, _row(spec).alias("old"), "refresh")
    sides = new.unionByName(log, allowMissingColumns=True)
    both = sides.groupBy(*keys).agg(F.max("new").alias("new"), F.max_by("old", "refresh").alias("old"))
    return both.filter(~F.col("new").eqNullSafe(F.col("old")))


def _valid(side: str) -> Column:
    return F.col(side).isNotNull() & F.col(f"{side}.failed_column").isNull()


def _count(changes: DataFrame) -> dict[str, int]:
    old, new = _valid("old"), _valid("new")
    cases = {"inserted": new & ~old, "updated": new & old, "deleted": old & ~new}
    return changes.agg(F.count(F.lit(1)).alias("rows"), *[F.count(F.when(c, 1)).alias(n) for n, c in cases.items()]).first().asDict()


def refresh_changed_rows(staging: TableStore, warehouse: TableStore) -> DataFrame:
    """Bring all seven warehouse tables up to date in one commit.

    Per table: rows inserted, updated, deleted (now rejected) and unchanged.  If
    nothing was staged since the last refresh, nothing is written.
    """
    notes = [json.loads(n) for n in warehouse.notes(WRITER)]
    last = notes[-1] if notes else {"since": "", "rows": {}}
    newest = max(_commit_of(staging, n, p) for n in WAREHOUSE_TABLES for p in staging.paths(n)) if staging.tables() else ""
    report: dict[str, dict[str, int]] = {}
    if newest == last["since"]:
        report = {t: dict.fromkeys(COUNTS[:3], 0) | {"unchanged": n} for t, n in last["rows"].items()}
    else:
        number = warehouse.next_batch_id(WRITER)
        changes = {n: _differences(staging, warehouse, n, last["since"]).persist(StorageLevel.MEMORY_AND_DISK)
                   for n in WAREHOUSE_TABLES}
        try:
            tables = {}
            with ThreadPoolExecutor(len(changes)) as pool:  # the tables are compared side by side
                counted = list(pool.map(_count, changes.values()))
            for (name, df), counts in zip(changes.items(), counted):
                spec, changed = WAREHOUSE_TABLES[name], counts.pop("rows")
                before = last["rows"].get(spec.name, 0)
                report[spec.name] = counts | {"unchanged": before - counts["updated"] - counts["deleted"]}
                if changed:
                    tables[spec.name] = df.select(*spec.key, "new.*", F.lit(number).cast("long").alias("refresh"))
            rows = {t: c["inserted"] + c["updated"] + c["unchanged"] for t, c in report.items()}
            warehouse.append(tables, number, WRITER, note=json.dumps({"since": newest, "rows": rows}))
        finally:
            for df in changes.values():
                df.unpersist()
    return warehouse.spark.createDataFrame([(t, *(c[n] for n in COUNTS)) for t, c in report.items()],
                                           "table_name string, " + ", ".join(f"{n} long" for n in COUNTS))


def _latest(warehouse: TableStore, spec: TableSpec) -> DataFrame:
    rows = warehouse.read(spec.name).select(*spec.key, _row(spec).alias("row"), "refresh")
    return rows.groupBy(*spec.key).agg(F.max_by("row", "refresh").alias("row")).select(*spec.key, "row.*")


def read_refreshed(warehouse: TableStore, spec: TableSpec) -> DataFrame:
    """Current rows of a warehouse table that is kept up to date by refreshes."""
    return _latest(warehouse, spec).filter("failed_column is null").select(*spec.columns)


def read_rejected(warehouse: TableStore, spec: TableSpec) -> DataFrame:
    """Rows that the warehouse table currently rejects, each with the column that failed."""
    return _latest(warehouse, spec).filter("failed_column is not null").select(*spec.columns, "failed_column")
