"""Near-duplicate documents by SimHash, linked by meeting in the middle.

Two fingerprints at most ``radius`` bits apart have a common neighbour half way
between them.  So every fingerprint emits the variants within half the radius,
equal variants meet in a shuffle, and each pair that met is verified.

Flipping bits anywhere in 64 would take 2,081 variants for a radius of 4.  But of
any four differing bits at least two fall into one third of the fingerprint, and
the other two thirds differ in two bits at most.  So variants are made of two
thirds at a time, in all three ways, within half of that smaller radius: 131 in
all, and no pair is missed.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dukaflow.llm import buckets
from dukaflow.llm.common import ROW_KEY, keyed, read_documents, stored
from dukaflow.llm.components import components, spanning_links
from dukaflow.llm.hashing import text_bytes

SHINGLE = 4
RADIUS = 4
SEED = 42
THIRDS = ((0, 22), (22, 43), (43, 64))
SHINGLES_AT_ONCE = 1 << 16
PRINTS_AT_ONCE = 4096


def fingerprint(text: bytes, shingle: int = SHINGLE) -> int:
    """SimHash of a UTF-8 text, as a signed 64-bit number.

    A-Z count as lower case.  A bit is set if it is in the hashes of over half of
    the shingles of ``shingle`` words; a shorter text is one shingle, and a text
    without words has fingerprint 0.
    """
    words = text.lower().split()  # of bytes: only ASCII letters and white space
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.r_[0, ends[:-1] + 1]
    n = max(1, len(words) - shingle + 1)
    starts, ends = starts[:n].tolist(), ends[-n:].tolist()
    digest, counts = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for k in range(0, n, SHINGLES_AT_ONCE):
        hashes = np.array([digest(joined[a:b], SEED) for a, b in
                           zip(starts[k:k + SHINGLES_AT_ONCE], ends[k:k + SHINGLES_AT_ONCE])], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(0, dtype=np.int64)
    return int(np.packbits(counts * 2 > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE, id_col: str = "doc_id", text_col: str = "text",
                 carried: Sequence[str] = ()) -> DataFrame:
    """id, the columns ``carried`` and print of every document; null texts have no words."""
    names = ["id", *carried]
    types = [docs.schema[c].dataType.simpleString() for c in (id_col, *carried)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t.tobytes(), shingle) for t in text_bytes(batch["text"])]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in names), pa.array(prints, pa.int64())], [*names, "print"])

    return (docs.select(F.col(id_col).alias("id"), *carried, F.col(text_col).alias("text"))
            .mapInArrow(run, ", ".join([*(f"{c} {t}" for c, t in zip(names, types)), "print long"])))


def _masks(radius: int) -> list[tuple[int, np.ndarray]]:
    """For each third left out: the bits kept, and the flips that make its variants."""
    most = (radius - -(-radius // 3) + 1) // 2
    out = []
    for a, b in THIRDS:
        kept = [i for i in range(64) if not a <= i < b]
        flips = [sum(1 << i for i in some) for k in range(most + 1) for some in combinations(kept, k)]
        out.append((sum(1 << i for i in kept), np.array(flips, np.uint64)))
    return out


def _near(prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what is within the radius among prints of one variant.

    A print looks only at those not reached yet, so a dense group is linked in
    a few steps instead of by all its pairs.
    """
    one, two, left = [], [], prints
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            x = reached.pop()
            close = np.bitwise_count(left ^ x) <= radius
            if close.any():
                found = left[close]
                one.append(np.full(len(found), x, prints.dtype))
                two.append(found)
                reached += found.tolist()
                left = left[~close]
    return np.concatenate([prints[:0], *one]), np.concatenate([prints[:0], *two])


def near_links(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links (a, b) whose components are those of all pairs within ``radius``; ``prints`` are distinct."""
    masks = _masks(radius)
    bits = buckets.bucket_bits(prints.count() * sum(len(flips) for _, flips in masks))

    def vary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            every = batch["print"].to_numpy().astype(np.uint64)
            for k in range(0, len(every), PRINTS_AT_ONCE):
                some = every[k:k + PRINTS_AT_ONCE]
                for third, (kept, flips) in enumerate(masks):
                    keys = (((some & np.uint64(kept))[:, None] ^ flips).ravel() + np.uint64(third)) * np.uint64(0x9E3779B97F4A7C15)
                    yield buckets.sent((keys >> np.uint64(40)).astype(np.int64) >> (24 - bits), keys, np.repeat(some, len(flips)))

    def verify(bucket: int, keys: np.ndarray, some: np.ndarray) -> pa.Table:
        order, first = buckets.runs(keys)
        some, sizes = some[order], np.diff(np.r_[first, len(order)])
        pairs = first[sizes == 2]
        close = np.bitwise_count(some[pairs] ^ some[pairs + 1]) <= radius
        one, two = [some[pairs][close]], [some[pairs + 1][close]]
        for start, size in zip(first[sizes > 2].tolist(), sizes[sizes > 2].tolist()):
            a, b = _near(some[start:start + size], radius)
            one.append(a)
            two.append(b)
        a, b = spanning_links(np.concatenate(one), np.concatenate(two))
        return pa.Table.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    return buckets.solved(prints.mapInArrow(vary, buckets.schema(2)), [np.uint64, np.uint64], verify, "a long, b long")


def _grouped(docs: DataFrame, shingle: int, radius: int, id_col: str, text_col: str, carried: Sequence[str] = ()) -> DataFrame:
    """id, ``carried``, print, root (one print of the group, which names it) and component_id of every document."""
    prints = stored(fingerprints(docs, shingle, id_col, text_col, carried), "simhash-prints")
    distinct = stored(prints.groupBy("print").agg(F.min("id").alias("least")), "simhash-distinct")
    roots = components(near_links(distinct.select("print"), radius))
    rooted = distinct.join(roots.withColumnRenamed("node", "print"), "print", "left").withColumn("root", F.coalesce("root", "print"))
    named = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    names = stored(rooted.join(named, "root").select("print", "root", "component_id"), "simhash-names")
    return prints.join(names, "print")


def near_copies(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col``, fingerprint (16 hex digits) and component_id.

    component_id is the smallest id that chains of fingerprints at most
    ``radius`` bits apart lead to.  Texts without words share fingerprint 0.
    Null ids never name a component unless it has no other.  Other columns are
    not read.
    """
    return (_grouped(docs, shingle, radius, id_col, text_col)
            .select(F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"))


def without_near_copies(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS, id_col: str = "doc_id",
                        text_col: str = "text") -> DataFrame:
    """One document of each group, that with the smallest id, with all its columns.

    Ids may be null or repeated: of rows that share the smallest id, one stays.
    """
    rows = keyed(docs, "near-copies-rows")
    stays = (_grouped(rows, shingle, radius, id_col, text_col, [ROW_KEY]).filter(F.col("id").eqNullSafe(F.col("component_id")))
             .groupBy("root").agg(F.min(ROW_KEY).alias(ROW_KEY)).select(ROW_KEY))
    return rows.join(stays, ROW_KEY, "left_semi").select(*docs.columns)


def document_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups over all documents."""
    return near_copies(read_documents(spark, tables_dir))
