"""Large numbers of small numeric records, shuffled as arrays.

Millions of rolling windows or fingerprint variants cost far more as rows than
as numbers.  Here a task sorts its records into buckets by key and emits one row
per bucket with the records' columns as bytes; Spark groups the rows by bucket,
and one numpy function sees all records of a bucket at once.  A caller chooses
the number of buckets by the number of records, so that a bucket stays small,
and combines records of one key before sending them, so that no key is large.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

RECORDS_PER_BUCKET = 1 << 20
MOST_BITS = 24


def bucket_bits(records: int) -> int:
    """Bits that number enough buckets for ``records``."""
    return min(MOST_BITS, max(0, (records // RECORDS_PER_BUCKET).bit_length()))


def schema(columns: int) -> str:
    return "bucket int, " + ", ".join(f"c{i} binary" for i in range(columns))


def sent(bucket: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
    """A row per bucket with its records' values of each column."""
    order = np.argsort(bucket, kind="stable")
    bucket = bucket[order]
    first = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]]) if len(bucket) else np.zeros(0, np.int64)
    cuts = np.r_[first, len(bucket)].astype(np.int64)
    arrays = [pa.array(bucket[first].astype(np.int32))]
    for values in columns:
        data = pa.py_buffer(values[order].tobytes())
        places = pa.py_buffer((cuts * values.itemsize).astype(np.int32).tobytes())
        arrays.append(pa.Array.from_buffers(pa.binary(), len(first), [None, places, data]))
    return pa.RecordBatch.from_arrays(arrays, ["bucket", *(f"c{i}" for i in range(len(columns)))])


def solved(rows: DataFrame, kinds: list, solve: Callable[..., pa.Table], result: str) -> DataFrame:
    """``solve(bucket, *columns)`` for every bucket of ``rows``, whose columns hold numbers of ``kinds``."""
    def run(table: pa.Table) -> pa.Table:
        columns = [np.frombuffer(b"".join(table[f"c{i}"].to_pylist()), kind) for i, kind in enumerate(kinds)]
        return solve(table["bucket"][0].as_py(), *columns)

    return rows.groupBy("bucket").applyInArrow(run, result)


def runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that brings equal keys together, and where each run of them begins in it."""
    order = np.lexsort(keys[::-1]) if len(keys) > 1 else np.argsort(keys[0], kind="stable")
    changed = np.zeros(len(order), bool)
    changed[:1] = True
    for key in keys:
        key = key[order]
        changed[1:] |= key[1:] != key[:-1]
    return order, np.flatnonzero(changed)


def answered(ids: np.ndarray, values: np.ndarray, bits: int) -> pa.Table:
    """Values for documents, sorted into buckets of documents; what ``by_document`` takes."""
    return pa.Table.from_batches([sent((ids.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(40))
                                       .astype(np.int64) >> (MOST_BITS - bits), ids, values)])


def by_document(answers: DataFrame, kind: type, column: str, of: str) -> DataFrame:
    """One row per document with all its values: id and an array ``column`` of SQL type ``of``."""
    def gather(bucket: int, ids: np.ndarray, values: np.ndarray) -> pa.Table:
        order, first = runs(ids)
        cuts = pa.array(np.r_[first, len(ids)].astype(np.int32))
        return pa.Table.from_arrays([pa.array(ids[order][first]), pa.ListArray.from_arrays(cuts, pa.array(values[order]))],
                                    ["id", column])

    return solved(answers, [np.int64, kind], gather, f"id long, {column} array<{of}>")
