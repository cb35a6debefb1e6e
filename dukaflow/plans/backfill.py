"""Backfill of the staging tables one order date at a time.

Dates are processed in ascending order with null dates last.  Each date's
lines contribute their own staged rows (partial sums, latest candidates);
``days_per_commit`` consecutive dates travel in one commit, whose note records
the last completed date, so a stopped backfill resumes after it.  Because
staged rows merge on read, the final tables equal a full batch build for any
chunking and any order.

Many commits are written in one go, since a few dates alone keep no cluster busy.
When all that is left fits in one go, each table reads its columns of the source once.
Otherwise the lines are first laid out by date, with their invoice keys, and a go then
reads only the files and row groups that hold its dates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dukaflow.operators import star
from dukaflow.sinks.store import TableStore

BY_DATE = "lines_by_date"
# After the date, columns that spread a date with very many lines over several files.
_LAYOUT = ("order_date", "order_time", "invoice_number")
_NULL_CHUNK = "null"
_WRITER = "backfill"
# Commits written in one go; a stopped run repeats at most these.
COMMITS_AT_ONCE = 32


def _chunks(items: list, size: int) -> list[list]:
    return [items[i:i + size] for i in range(0, len(items), size)]


def _progress(store: TableStore) -> tuple[dt.date | None, bool]:
    """(last completed date, whether the null-date chunk is done) from the commit notes."""
    last, null_done = None, False
    for note in store.notes(_WRITER):
        if note == _NULL_CHUNK:
            null_done = True
        else:
            d = dt.date.fromisoformat(note)
            last = d if last is None or d > last else last
    return last, null_done


def _lay_out(store: TableStore, lines: DataFrame) -> DataFrame:
    keyed = star.keyed_lines(lines)
    store.replace({BY_DATE: keyed.repartitionByRange(*_LAYOUT).sortWithinPartitions("order_date")}, note="lay out")
    return store.read(BY_DATE)


def _stage(store: TableStore, lines: DataFrame, chunks: dict[str, list[dt.date | None]]) -> None:
    """Commit the staged rows of each chunk, given by its note and its order dates."""
    days = [(day, k) for k, chunk in enumerate(chunks.values()) for day in chunk]
    known = [day for day, _ in days if day is not None]
    # The range lets a scan skip files; the chunk is looked up, as a condition for each would slow down every line.
    inside = F.col("order_date").between(F.lit(min(known)), F.lit(max(known))) if known else F.lit(False)
    if len(known) < len(days):
        inside |= F.col("order_date").isNull()
    chunk_of = F.broadcast(store.spark.createDataFrame(days, "day date, chunk int"))
    part = lines.filter(inside).join(chunk_of, F.col("order_date").eqNullSafe(F.col("day"))).drop("day")
    staged = star.contributions(part, by=("chunk", "order_date"), keep=("chunk",))
    store.append_split(staged, "chunk", list(chunks), _WRITER)


def backfill_by_day(store: TableStore, lines: DataFrame, days_per_commit: int = 1,
                    max_commits: int | None = None) -> bool:
    """Merge ``lines`` into the staging tables date by date; True once every chunk is done.

    ``max_commits`` bounds one run (a backfill window); the next run resumes
    after the last completed date, over the lines that an earlier run laid out, if any did.
    """
    laid_out = store.exists(BY_DATE)
    if laid_out:
        lines = store.read(BY_DATE)
    last, null_done = _progress(store)
    # The list of distinct dates is one row per calendar day: small and bounded.
    dates = sorted(r[0] for r in lines.select("order_date").filter(F.col("order_date").isNotNull())
                   .distinct().collect())
    if last is not None:
        dates = [d for d in dates if d > last]
    chunks = [(chunk[-1].isoformat(), chunk) for chunk in _chunks(dates, max(1, days_per_commit))]
    if not null_done:
        chunks.append((_NULL_CHUNK, [None]))
    if len(chunks) > COMMITS_AT_ONCE and not laid_out:
        lines = _lay_out(store, lines)
    now = chunks[:max_commits]
    for some in _chunks(now, COMMITS_AT_ONCE):
        _stage(store, lines, dict(some))
    return len(now) == len(chunks)
