"""Importance resampling: documents drawn by how much their word n-grams resemble a target text.

Every n-gram falls into a bucket by its CRC-32.  A text is scanned once: its
words, joined by one blank, give a running CRC that is noted after every word.
The CRC of any n-gram follows from two of those notes, because CRC is linear over
GF(2): shifting the earlier one by the n-gram's length and adding it (exclusive or)
cancels all that stands before the n-gram.

A bucket's gain is the logarithm of how much more frequent it is in the target than
in the documents; a document weighs the mean gain of its n-grams.  Adding Gumbel
noise to the weights and taking the greatest sums draws without replacement, with
chances that grow exponentially with the weight.
"""

from __future__ import annotations

import functools
import hashlib
import math
from collections.abc import Iterator
from itertools import accumulate, chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dukaflow.llm.common import read_documents, stored
from dukaflow.llm.hashing import text_bytes, text_groups

LONGEST = 2
BUCKETS = 10_000
PERCENT = 25
LEAST_WORDS = 20
SEED = 7

# The reversed polynomial of CRC-32.
POLYNOMIAL = 0xEDB88320
# Lengths are worked through in digits of this many bits.
DIGIT = 6
# Digits, ASCII letters in lower case and everything beyond ASCII make words; the rest separates them.
_CLEAN = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def _byte_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, table >> 1 ^ np.uint32(POLYNOMIAL), table >> 1)
    return table


_BYTE = _byte_table()


@functools.lru_cache(maxsize=None)
def _shifts(level: int) -> np.ndarray:
    """[digit, place, byte]: that byte at that place of a CRC, shifted by digit * 2**(DIGIT * level) bytes."""
    places = np.arange(4, dtype=np.uint32)[:, None] * np.uint32(8)
    tables = [np.arange(256, dtype=np.uint32)[None, :] << places]
    if level == 0:
        once = lambda v: _BYTE[v & 255] ^ v >> np.uint32(8)
    else:
        below = _shifts(level - 1)
        # One step of this level is a last digit's step of the level below, and one step more.
        once = lambda v: _looked_up(below[1], _looked_up(below[-1], v))
    for _ in range((1 << DIGIT) - 1):
        tables.append(once(tables[-1]))
    return np.stack(tables)


def _looked_up(table: np.ndarray, v: np.ndarray) -> np.ndarray:
    return table[0][v & 255] ^ table[1][v >> 8 & 255] ^ table[2][v >> 16 & 255] ^ table[3][v >> 24]


def shifted(crc: np.ndarray, length: np.ndarray) -> np.ndarray:
    """What each ``crc`` adds to the CRC of a text that goes on for ``length`` bytes more."""
    crc, level = crc.copy(), 0
    while len(length) and length.max():
        digit = length & (1 << DIGIT) - 1
        at, table = np.flatnonzero(digit), _shifts(level)
        v, digit = crc[at], digit[at]
        crc[at] = (table[digit, 0, v & 255] ^ table[digit, 1, v >> 8 & 255] ^ table[digit, 2, v >> 16 & 255]
                   ^ table[digit, 3, v >> 24])
        length, level = length >> DIGIT, level + 1
    return crc


def ngram_crcs(texts: list[np.ndarray], longest: int = LONGEST) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """CRC-32 of every run of 1 to ``longest`` words: number of its text, CRC; and the words of each text."""
    words = [t.tobytes().translate(_CLEAN).split() for t in texts]
    counts = np.array([len(w) for w in words], np.int64)
    every = list(chain.from_iterable(words))
    if not every:
        return np.zeros(0, np.int64), np.zeros(0, np.uint32), counts
    # The running CRC after each word, a blank standing before every word.
    ends = np.fromiter(accumulate(every, lambda crc, word: crc32(b" " + word, crc), initial=0), np.uint32, len(every) + 1)
    starts = ~ends[:-1]
    starts = ~(_BYTE[(starts ^ 32) & 255] ^ starts >> np.uint32(8))  # after the blank
    upto = np.cumsum(np.fromiter(map(len, every), np.int64, len(every)) + 1)
    text = np.repeat(np.arange(len(texts)), counts)
    owners, crcs = [], []
    for n in range(1, min(longest, len(every)) + 1):
        first = np.flatnonzero(text[:len(text) - n + 1] == text[n - 1:])
        last = first + n - 1
        length = upto[last] - np.r_[0, upto][first] - 1
        owners.append(text[first])
        crcs.append(ends[last + 1] ^ shifted(starts[first], length))
    return np.concatenate(owners), np.concatenate(crcs), counts


def features(texts: DataFrame, longest: int = LONGEST, buckets: int = BUCKETS, id_col: str | None = None,
             text_col: str = "text") -> DataFrame:
    """Per text: id (null without ``id_col``), n_words and buckets (one unsigned 32-bit number per n-gram)."""
    ident = F.col(id_col) if id_col else F.lit(None).cast("long")
    id_type = texts.schema[id_col].dataType.simpleString() if id_col else "long"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            every = list(text_bytes(batch["text"]))
            for a, b in text_groups(every):
                owner, crcs, n_words = ngram_crcs(every[a:b], longest)
                order = np.argsort(owner, kind="stable")
                found = (crcs[order] % np.uint32(buckets)).astype("<u4")
                cuts = np.cumsum(np.bincount(owner, minlength=b - a)).tolist()
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].slice(a, b - a), pa.array(n_words),
                     pa.array([found[i:j].tobytes() for i, j in zip([0, *cuts], cuts)], pa.binary())],
                    ["id", "n_words", "buckets"])

    return (texts.select(ident.alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(run, f"id {id_type}, n_words long, buckets binary"))


def bucket_counts(found: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """N-grams in each bucket over all texts; every task adds up its own first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for some in text_bytes(batch["buckets"]):
                total += np.bincount(some.view("<u4"), minlength=buckets)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at.astype(np.int32)), pa.array(total[at])], ["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    # One row per bucket, however many texts there are.
    for bucket, n in found.select("buckets").mapInArrow(run, "bucket int, n long").groupBy("bucket").agg(F.sum("n")).collect():
        out[bucket] = n
    return out


def gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, 1000 times the logarithm of its frequency in the target over that in the documents, rounded down."""
    size, all_documents, all_target = len(documents), int(documents.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (all_documents + size) / ((s + 1) * (all_target + size))))
                     for s, t in zip(documents.tolist(), target.tolist())], np.int64)


def noise(key: str) -> int:
    """Gumbel noise in thousandths, rounded down, that depends on the key alone."""
    h = int(hashlib.sha256(key.encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def _scored(found: DataFrame, gain: np.ndarray, seed: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            some = [x.view("<u4") for x in text_bytes(batch["buckets"])]
            weight = [int(gain[x].sum()) // len(x) if len(x) else 0 for x in some]
            ids = ["" if i is None else str(i) for i in batch["id"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["n_words"], pa.array([len(x) for x in some], pa.int64()), pa.array(weight, pa.int64()),
                 pa.array([w + noise(f"{seed}:{i}") for i, w in zip(ids, weight)], pa.int64())],
                ["id", "n_words", "n_features", "weight", "score"])

    id_type = found.schema["id"].dataType.simpleString()
    return found.mapInArrow(run, f"id {id_type}, n_words long, n_features long, weight long, score long")


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS,
             longest: int = LONGEST, buckets: int = BUCKETS, seed: int = SEED, id_col: str = "doc_id",
             text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col``, n_words, n_features, weight, score and rank.

    Of the documents with at least ``least_words`` words, ``percent`` percent are
    drawn, those with the greatest scores, ties to the smaller id; rank counts them
    from 1 and is null for all others.  Null and empty texts, in either table, have
    no n-grams and weigh 0; a null id counts as empty text.  Repeated rows are
    scored each and share their score.  Of ``target`` only ``text_col`` is read, of
    ``docs`` also ``id_col``.
    """
    found = stored(features(docs, longest, buckets, id_col, text_col), "resampling-features")
    gain = gains(bucket_counts(found, buckets), bucket_counts(features(target, longest, buckets, None, text_col), buckets))
    scored = stored(_scored(found, gain, seed).withColumn("long_enough", F.col("n_words") >= least_words), "resampling-scores")
    drawn = scored.filter("long_enough").count() * percent // 100
    order = [F.desc("long_enough"), F.desc("score"), F.asc("id")]
    placed = stored(scored.repartitionByRange(*order).sortWithinPartitions(*order)
                    .withColumn("part", F.spark_partition_id())
                    .withColumn("place", F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)), "resampling-order")
    # One row per partition of the order.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (placed.groupBy("part").agg(F.count(F.lit(1)).alias("rows"))
             .select("part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("before")))
    rank = F.col("before") + F.col("place") + 1
    return placed.join(F.broadcast(parts), "part").select(
        F.col("id").alias(id_col), "n_words", "n_features", "weight", "score", F.when(rank <= drawn, rank).alias("rank"))


def document_resampling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents weighed by their likeness to the benchmark texts, and the quarter that is drawn."""
    target = spark.read.parquet(f"{tables_dir.rstrip('/')}/benchmark.parquet")
    return resample(read_documents(spark, tables_dir), target).select("doc_id", "n_features", "weight", "score", "rank")
