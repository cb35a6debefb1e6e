"""A folder of tables with an append-only commit log.

Tables are Parquet files, or of any other file format that Spark reads and
writes.  Plain files have no transactions and no MERGE, and overwriting a folder
while it is being read fails half-way.  ``TableStore`` keeps every write:

* each write goes to a new folder ``<root>/<table>/<commit id>/``;
* a commit is one small JSON row appended to ``<root>/_log/`` naming the
  tables it wrote, so several tables become visible together or not at all;
* ``replace`` makes a table's new folder its whole content from then on;
  ``append`` adds a folder tagged with its writer and the writer's batch id.
  A batch that this writer has committed is skipped, so a replayed micro-batch
  changes nothing, while writers that share a table never mistake each other's
  batches for their own.

Readers resolve the log to a list of folders and read them with one scan.
A long-lived table is compacted by replacing it with its merged content, after which older folders are no longer read.
Nothing is deleted unless ``remove_outdated`` is called.
The log is small (one row per commit) and is the only thing read on the
driver.
"""

from __future__ import annotations

import json
import time
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Tables of one commit written at the same time.
MAX_PARALLEL_WRITES = 8

LOG_SCHEMA = T.StructType([
    T.StructField("commit_id", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("writer", T.StringType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("tables", T.ArrayType(T.StringType())),
    T.StructField("note", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("counts", T.MapType(T.StringType(), T.LongType())),
    T.StructField("schemas", T.MapType(T.StringType(), T.StringType())),
])


class TableStore:
    """Versioned tables under one root folder (see the module docstring).

    The store object keeps the commit log it has read, adding its own commits
    to it; a store has one writer at a time, and ``refresh`` re-reads the log
    written by others.  ``file_format`` and ``options`` are those of Spark's readers
    and writers and hold for all tables of the store.
    """

    def __init__(self, spark: SparkSession, root: str, file_format: str = "parquet",
                 options: dict[str, str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.file_format = file_format
        self.options = options or {}
        self._rows: list[Row] | None = None
        # Folders that this object has written.
        self._written: set[str] = set()

    # ------------------------------------------------------------- log

    def refresh(self) -> None:
        """Forget the cached commit log; the next call reads it again."""
        self._rows = None

    def _log(self) -> list[Row]:
        if self._rows is None:
            try:
                rows = self.spark.read.schema(LOG_SCHEMA).json(f"{self.root}/_log").collect()
            except AnalysisException as e:
                if "PATH_NOT_FOUND" not in str(e) and "does not exist" not in str(e):
                    raise
                rows = []
            self._rows = sorted(rows, key=lambda r: r.commit_id)
        return self._rows

    def _commit(self, kind: str, tables: list[str], batch_id: int | None, note: str, commit_id: str,
                writer: str | None = None, location: str | None = None, counts: dict[str, int] | None = None,
                schemas: dict[str, T.StructType] | None = None) -> None:
        # A schema is noted when it is new to its table.
        new = {n: s.json() for n, s in (schemas or {}).items() if self._declared_schema(n) != s}
        self._add_to_log([(commit_id, kind, writer, batch_id, tables, note, location, counts, new)])

    def _add_to_log(self, rows: list[tuple]) -> None:
        log = self._log()
        self.spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").json(f"{self.root}/_log")
        log += [Row(**dict(zip(LOG_SCHEMA.fieldNames(), row))) for row in rows]

    @staticmethod
    def _new_id() -> str:
        return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"

    def committed_batches(self, writer: str) -> set[int]:
        return {r.batch_id for r in self._log() if r.kind == "append" and r.writer == writer}

    def notes(self, writer: str) -> list[str]:
        """Notes of one writer's commits, oldest first."""
        return [r.note for r in self._log() if r.note and r.writer == writer]

    def tables(self) -> set[str]:
        return {t for r in self._log() for t in r.tables}

    # ---------------------------------------------------------- writes

    def _write(self, tables: dict[str, DataFrame], commit_id: str) -> dict[str, int]:
        """Write each table's folder; returns the row count of each, observed during the write."""
        # The tables of one commit are independent Spark jobs; submitting them
        # together lets the scheduler fill the cluster instead of running one
        # small job after another.
        def write(item: tuple[str, DataFrame]) -> tuple[str, int]:
            name, df = item
            folder, seen = self.folder(name, commit_id), Observation(f"rows_{name}")
            df.observe(seen, F.count(F.lit(1)).alias("rows")).write.format(self.file_format).options(
                **self.options).mode("errorifexists").save(folder)
            self._written.add(folder)
            return name, int(seen.get["rows"])

        if len(tables) < 2:
            return dict(map(write, tables.items()))
        with ThreadPoolExecutor(max_workers=min(len(tables), MAX_PARALLEL_WRITES)) as pool:
            return dict(f.result() for f in [pool.submit(write, item) for item in tables.items()])

    def replace(self, tables: dict[str, DataFrame], note: str = "") -> str:
        """Make each DataFrame the whole content of its table, all in one commit."""
        commit_id = self._new_id()
        counts = self._write(tables, commit_id)
        self._commit("replace", sorted(tables), None, note, commit_id, counts=counts,
                     schemas={n: df.schema for n, df in tables.items()})
        return commit_id

    def append(self, tables: dict[str, DataFrame], batch_id: int, writer: str, note: str = "") -> str | None:
        """Add one micro-batch's rows to each table, all in one commit.

        Returns the commit id, or None when ``writer`` has already committed
        ``batch_id`` (a replay), in which case nothing is written.
        """
        if batch_id in self.committed_batches(writer):
            return None
        commit_id = self._new_id()
        counts = self._write(tables, commit_id)
        self._commit("append", sorted(tables), batch_id, note, commit_id, writer=writer, counts=counts,
                     schemas={n: df.schema for n, df in tables.items()})
        return commit_id

    def append_split(self, tables: dict[str, DataFrame], by: str, notes: list[str], writer: str) -> list[str]:
        """Add rows as one batch for each of ``notes``, in commits of their own.

        The integer column ``by``, which is not stored with the rows, holds the position of
        the note of each row's batch.  Each table is written once for all batches, with a folder for each.
        The commits become visible together; returns their ids.
        """
        commit_id, first = self._new_id(), self.next_batch_id(writer)
        ids = [f"{commit_id}/{by}={k}" for k in range(len(notes))]

        def write(item: tuple[str, DataFrame]) -> dict[str, int]:
            name, df = item
            folder = self.folder(name, commit_id)
            df.write.partitionBy(by).format(self.file_format).options(**self.options).mode("errorifexists").save(folder)
            rows = self.spark.read.schema(df.schema).format(self.file_format).options(**self.options).load(folder)
            counts = {r[0]: r[1] for r in rows.groupBy(by).count().collect()}  # one row per batch
            self._written.update(self.folder(name, ids[k]) for k in counts)
            return counts

        with ThreadPoolExecutor(max_workers=min(len(tables), MAX_PARALLEL_WRITES)) as pool:
            counts = dict(zip(tables, pool.map(write, tables.items())))
        self.create({n: df.drop(by).schema for n, df in tables.items()})
        # A batch without rows for a table has no folder there.
        self._add_to_log([(ids[k], "append", writer, first + k, sorted(n for n in tables if k in counts[n]), note, None,
                           {n: c[k] for n, c in counts.items() if k in c}, {}) for k, note in enumerate(notes)])
        return ids

    def create(self, schemas: dict[str, T.StructType], note: str = "create") -> str | None:
        """Declare empty tables that do not exist yet, in one commit that writes no data."""
        missing = {n: s for n, s in schemas.items() if not self.exists(n)}
        if not missing:
            return None
        commit_id = self._new_id()
        self._commit("create", sorted(missing), None, note, commit_id,
                     schemas=missing)
        return commit_id

    def written_rows(self, name: str) -> int:
        """Rows of table ``name`` as counted while its current folders were written."""
        total, seen = 0, set()
        for r in self._log():
            if name not in r.tables or r.kind == "create":
                continue
            n = (r.counts or {}).get(name, 0)
            if r.kind == "replace":
                total, seen = n, set()
            elif (r.writer, r.batch_id) not in seen:
                seen.add((r.writer, r.batch_id))
                total += n
        return total

    def link(self, name: str, location: str, note: str = "") -> str:
        """Make existing files at ``location``, of the store's format, the whole content of table ``name``."""
        commit_id = self._new_id()
        self._commit("replace", [name], None, note, commit_id, location=location)
        return commit_id

    def next_batch_id(self, writer: str) -> int:
        done = self.committed_batches(writer)
        return max(done) + 1 if done else 0

    def folder(self, name: str, commit_id: str) -> str:
        """Folder holding the rows that commit ``commit_id`` wrote to table ``name``."""
        return f"{self.root}/{name}/{commit_id}"

    def remove_outdated(self) -> list[str]:
        """Delete what this object has written and later replaced; DataFrames read from it before fail.

        Returns the other folders that are no longer read: those of earlier runs and
        those that a table was linked to, which are left alone.
        """
        current = {p for t in self.tables() for p in self.paths(t)}
        outdated = {r.location or self.folder(t, r.commit_id) for r in self._log() if r.kind != "create" for t in r.tables} - current
        context, left = self.spark.sparkContext, []
        for folder in sorted(outdated):
            path = context._jvm.org.apache.hadoop.fs.Path(folder)
            files = path.getFileSystem(context._jsc.hadoopConfiguration())
            if folder in self._written:
                files.delete(path, True)
            elif files.exists(path):
                left.append(folder)
        return left

    # ----------------------------------------------------------- reads

    def paths(self, name: str) -> list[str]:
        out: list[str] = []
        seen: set[tuple[str, int]] = set()
        for r in self._log():
            if name not in r.tables or r.kind == "create":
                continue
            if r.kind == "replace":
                out, seen = [r.location or f"{self.root}/{name}/{r.commit_id}"], set()
            elif (r.writer, r.batch_id) not in seen:
                seen.add((r.writer, r.batch_id))
                out.append(f"{self.root}/{name}/{r.commit_id}")
        return out

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        """Current rows of table ``name`` (empty with ``schema`` when never written)."""
        paths = self.paths(name)
        if schema is None:
            schema = self._declared_schema(name)
        if not paths:
            if schema is None:
                raise KeyError(f"table {name} has never been written under {self.root}")
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.format(self.file_format).options(**self.options).load(paths)

    def _declared_schema(self, name: str) -> T.StructType | None:
        for r in reversed(self._log()):
            if r.schemas and name in r.schemas:
                return T.StructType.fromJson(json.loads(r.schemas[name]))
        return None

    def exists(self, name: str) -> bool:
        return any(name in r.tables for r in self._log())
