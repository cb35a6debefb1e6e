"""Removal of passages that an earlier document already has, word for word.

A passage counts from ``window`` words on.  Every such stretch contains a whole
block of the grid that cuts its document into blocks of (window + 1) / 2 words.
So it is enough to index those blocks and to probe the index with the rolling
windows of block length of all documents: wherever two documents share a passage,
some block of one is met by the other.

Each hit is then extended: the full windows around it are compared by a 96-bit
digest, and all but those of the smallest document id are repeats.  Repeated
windows overlap and so cover the maximal repeated passage.

Both comparisons first settle what they can inside a task and send one record
per task and key on, so a passage that a third of all documents share never
meets in one place more than once per task.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dukaflow.llm import buckets
from dukaflow.llm.common import read_documents, stored
from dukaflow.llm.hashing import joined_word_hashes, text_bytes, text_groups

WINDOW = 13
# Bits of a block's hash that are compared inside a bucket.
BLOCK_HASH_BITS = 31
_rng = np.random.default_rng(97)
_FACTORS = _rng.integers(0, 1 << 63, (3, 1024), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _hashes_at(words: np.ndarray, at: np.ndarray, length: int, which: int) -> np.ndarray:
    """A 64-bit hash of the ``length`` words from each of the places ``at``; ``which`` of three functions."""
    h = np.zeros(len(at), np.uint64)
    for k in range(length):
        h += words[at + k] * _FACTORS[which, k % 1024] + np.uint64(k)
    return (h ^ (h >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)


def _starts(counts: np.ndarray, length: int, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where ``length`` words fit, in texts that have ``window``: text number, place in it and in all words."""
    text = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = np.flatnonzero((place + length <= counts[text]) & (counts[text] >= window))
    return text[at], place[at], at


def _block_hashes(words: np.ndarray, at: np.ndarray, block: int, bits: int) -> np.ndarray:
    """Block hashes cut to a bucket's number and ``BLOCK_HASH_BITS`` more bits."""
    return (_hashes_at(words, at, block, 0) >> np.uint64(64 - bits - BLOCK_HASH_BITS)).astype(np.int64)


def _shared_blocks(docs: DataFrame, window: int, bits: int) -> DataFrame:
    """Hashes of each document's rolling blocks that other documents have too: id, hashes.

    Of the blocks shared between tasks only those count of which one lies on its
    document's grid.  Chance collisions cost work later on but change no result.
    """
    block = (window + 1) // 2
    low = (1 << BLOCK_HASH_BITS) - 1

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, ids = list(text_bytes(batch["text"])), batch["id"].to_numpy()
            for a, b in text_groups(texts):
                words, counts = joined_word_hashes(texts[a:b])
                text, place, at = _starts(counts, block, window)
                if not len(at):
                    continue
                hashes = _block_hashes(words, at, block, bits)
                order, first = buckets.runs(hashes)
                hashes, doc, grid = hashes[order], ids[a:b][text[order]], (place % block == 0)[order]
                least, most = np.minimum.reduceat(doc, first), np.maximum.reduceat(doc, first)
                key = hashes[first]
                yield buckets.sent(key >> BLOCK_HASH_BITS, least,
                                   ((key & low) << 1 | np.maximum.reduceat(grid, first)).astype(np.uint32))
                # What several texts of this task share is settled: negative buckets only pass through.
                here = np.repeat(least != most, np.diff(np.r_[first, len(order)]))
                yield buckets.sent(-1 - (hashes[here] >> BLOCK_HASH_BITS), doc[here],
                                   ((hashes[here] & low) << 1).astype(np.uint32))

    def meet(bucket: int, doc: np.ndarray, found: np.ndarray) -> pa.Table:
        if bucket >= 0:
            order, first = buckets.runs(found >> 1)
            doc, found = doc[order], found[order]
            hit = (np.minimum.reduceat(doc, first) != np.maximum.reduceat(doc, first)) & np.maximum.reduceat(found & 1, first)
            hit = np.repeat(hit.astype(bool), np.diff(np.r_[first, len(order)]))
            doc, found = doc[hit], found[hit]
        number = bucket if bucket >= 0 else -1 - bucket
        return buckets.answered(doc, (found >> 1).astype(np.int64) | number << BLOCK_HASH_BITS, bits)

    met = buckets.solved(docs.mapInArrow(probe, buckets.schema(2)), [np.int64, np.uint32], meet, buckets.schema(2))
    return buckets.by_document(met, np.int64, "hashes", "long")


def _repeats(docs: DataFrame, window: int, bits: int) -> DataFrame:
    """Where each document's repeated windows begin: id, at.  ``docs`` has id, text and hashes."""
    block = (window + 1) // 2

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, ids = list(text_bytes(batch["text"])), batch["id"].to_numpy()
            for a, b in text_groups(texts):
                words, counts = joined_word_hashes(texts[a:b])
                _, _, at = _starts(counts, block, window)
                known = batch["hashes"].slice(a, b - a).flatten().to_numpy()
                hits = np.zeros(len(words) + 1, np.int64)
                hits[at + 1] = np.isin(_block_hashes(words, at, block, bits), known)
                hits = np.cumsum(hits)
                text, place, at = _starts(counts, window, window)
                near = hits[at + window - block + 1] > hits[at]
                text, place, at = text[near], place[near].astype(np.uint32), at[near]
                if not len(at):
                    continue
                one, two = _hashes_at(words, at, window, 1), _hashes_at(words, at, window, 2)
                order, first = buckets.runs(one, two)
                one, two, doc, place = one[order], two[order], ids[a:b][text[order]], place[order]
                later = doc > np.repeat(np.minimum.reduceat(doc, first), np.diff(np.r_[first, len(order)]))
                # Texts after the first of this task are settled; the first still has to meet other tasks'.
                bucket = (two >> np.uint64(32)).astype(np.int64) >> (32 - bits)
                yield buckets.sent(np.where(later, -1 - bucket, bucket), doc, one, two.astype(np.uint32), place)

    def meet(bucket: int, doc: np.ndarray, one: np.ndarray, two: np.ndarray, place: np.ndarray) -> pa.Table:
        if bucket >= 0:
            order, first = buckets.runs(one, two)
            doc, place = doc[order], place[order]
            later = doc > np.repeat(np.minimum.reduceat(doc, first), np.diff(np.r_[first, len(order)]))
            doc, place = doc[later], place[later]
        return buckets.answered(doc, place.astype(np.int32), bits)

    met = buckets.solved(docs.mapInArrow(extend, buckets.schema(4)), [np.int64, np.uint64, np.uint32, np.uint32], meet,
                         buckets.schema(2))
    return buckets.by_document(met, np.int32, "at", "int")


def without_repeats(docs: DataFrame, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col``, text (the words kept, joined by one blank), n_words, n_removed.

    A word goes if it lies in ``window`` consecutive words that also stand in a
    document with a smaller id; what to remove is decided on the input alone.
    Ids are integers.  A null id keeps all its words, rows with the same id count
    as one document, and null texts have no words.  Other columns are not read.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = buckets.bucket_bits(size // 6)  # a word and its blank take about six bytes
    known = rows.filter("id is not null")
    hits = stored(_shared_blocks(known, window, bits), "passage-hits")
    repeats = stored(_repeats(known.join(hits, "id"), window, bits), "passage-repeats")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, n_words, n_removed = [], [], []
            ends = batch["at"].offsets.to_numpy()
            starts = batch["at"].values.to_numpy()
            for k, text in enumerate(text_bytes(batch["text"])):
                words = text.tobytes().split()  # of bytes, at the same six characters
                change = np.zeros(len(words) + 1, np.int64)
                np.add.at(change, starts[ends[k]:ends[k + 1]], 1)
                np.add.at(change, starts[ends[k]:ends[k + 1]] + window, -1)
                stays = np.cumsum(change)[:-1] == 0
                kept.append(b" ".join(compress(words, stays.tolist())))
                n_words.append(len(words))
                n_removed.append(len(words) - int(stays.sum()))
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(kept, pa.binary()).cast(pa.string()), pa.array(n_words, pa.int64()),
                 pa.array(n_removed, pa.int64())], ["id", "text", "n_words", "n_removed"])

    return (rows.join(repeats, "id", "left").withColumn("at", F.coalesce("at", F.array().cast("array<int>")))
            .mapInArrow(cut, "id long, text string, n_words long, n_removed long").withColumnRenamed("id", id_col))


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without passages of 13 words or more that an earlier one has; texts as SHA-256."""
    return without_repeats(read_documents(spark, tables_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
