"""Removal of byte strings that an earlier document already has, by sorted suffixes.

Suffixes that begin with the same ``length`` bytes stand together in a suffix
array.  Where such groups end is found on the Burrows-Wheeler transform alone:
starting from the interval of all suffixes, every interval is extended backwards by
each byte that stands before it, breadth first.  The k-th step marks the neighbours
that share k bytes, so common prefixes appear by increasing length, and the search
stops at ``length``: what is not marked by then shares at least as much.

One suffix array of a whole corpus fits on no machine.  So texts are cut where their
own content says so: each string of ``length`` bytes names the least of its
substrings of half that length (by hash) as its anchor.  Equal strings have equal
anchors.  Consecutive strings with one anchor form a segment, segments meet by
anchor in a shuffle, and each group of them gets a suffix array of its own.  A first
round exchanges only the anchors' hashes, and only segments whose anchor stands in
several documents are sent.

A task remembers what it has sent.  Of a passage that a third of all documents share
it sends one copy, and the documents it sees later are settled where they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dukaflow.llm import buckets
from dukaflow.llm.common import read_documents, stored
from dukaflow.llm.hashing import PIECE, text_bytes

LENGTH = 50
# No byte of a UTF-8 text.
END = 255
HASH_BITS = 32
# Keys that a task remembers; it forgets them all when there are more.
REMEMBERED = 1 << 21
# Segments that are shuffled to one place, and that share a suffix array.
SEGMENTS_PER_BUCKET = 1 << 18
SEGMENTS_AT_ONCE = 1 << 15
_PLACE_BITS = 23
_STEP = 0x5851F42D4C957F2D
_rng = np.random.default_rng(50)
_BYTE = _rng.integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_WORD = _rng.integers(0, 1 << 63, (2, 1 << 10), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


# ------------------------------------------------------------ suffix arrays

def sorted_rotations(text: np.ndarray, depth: int) -> np.ndarray:
    """Places of ``text``, read as a ring, in order of the ``depth`` (or more) bytes from each of them."""
    key = text.astype(np.uint64)
    for k in (1, 2, 4):
        key = key << np.uint64(8 * k) | np.roll(key, -k)
    order = np.argsort(key)
    key = key[order]
    changed = np.r_[True, key[1:] != key[:-1]]
    rank = np.empty(len(text), np.int64)
    rank[order] = np.maximum.accumulate(np.where(changed, np.arange(len(text)), 0))
    known = 8
    while known < depth:
        # Only what is still tied is sorted again, by the rank of what follows.
        tied = np.flatnonzero(~(changed & np.r_[changed[1:], True]))
        if not len(tied):
            break
        some = order[tied]
        key = rank[some] << 32 | rank[(some + known) % len(text)]
        by_key = np.argsort(key)
        order[tied], key = some[by_key], key[by_key]
        changed[tied] = np.r_[True, key[1:] != key[:-1]]
        rank[order[tied]] = np.maximum.accumulate(np.where(changed[tied], tied, 0))
        known *= 2
    return order


def group_starts(text: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Whether each place of ``order`` shares fewer than ``length`` bytes with the one before it."""
    n, places = len(text), np.arange(len(text))
    before = text[order - 1]
    by_byte = np.argsort(before, kind="stable")
    step = np.empty(n, np.int64)  # where a suffix stands once the byte before it is added
    step[by_byte] = places
    same = before[by_byte[1:]] == before[by_byte[:-1]]
    following, previous = np.full(n, n), np.full(n, -1)  # the next and last place with the same byte before it
    following[by_byte[:-1][same]] = by_byte[1:][same]
    previous[by_byte[1:][same]] = by_byte[:-1][same]
    found = np.zeros(n + 1, bool)
    found[[0, n]] = True
    low, high = np.array([0]), np.array([n])
    for _ in range(length):
        sizes = high - low
        at = np.arange(int(sizes.sum())) + np.repeat(low - (np.cumsum(sizes) - sizes), sizes)
        # One interval per byte that occurs in an interval: from its first place there to its last.
        first = at[previous[at] < np.repeat(low, sizes)]
        last = at[following[at] >= np.repeat(high, sizes)]
        low, high = np.sort(step[first]), np.sort(step[last]) + 1
        # An end that is known already was extended with the shorter prefix that it ends.
        new = ~found[high]
        low, high = low[new], high[new]
        found[high] = True
        if not len(low):
            break
    return found[:n]


# ----------------------------------------------------------------- segments

def _pieces(texts: list[np.ndarray], length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Groups of texts, long ones in overlapping parts: joined bytes; per part its text, place in it and place in the bytes."""
    parts, text, start, held = [], [], [], 0
    for k, data in enumerate(texts):
        for a in range(0, len(data) - length + 1, PIECE):
            parts.append(data[a:a + PIECE + length - 1])
            text.append(k)
            start.append(a)
            held += len(parts[-1])
            if held >= PIECE:
                yield np.concatenate(parts), np.array(text), np.array(start), np.cumsum([0, *map(len, parts)])
                parts, text, start, held = [], [], [], 0
    if parts:
        yield np.concatenate(parts), np.array(text), np.array(start), np.cumsum([0, *map(len, parts)])


_powers: list[np.ndarray] = []


def _anchor_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of the ``size`` bytes from each place."""
    if not _powers:
        count = 2 * PIECE + (1 << 16)
        for base in (_STEP, pow(_STEP, -1, 1 << 64)):
            _powers.append(np.cumprod(np.r_[np.uint64(1), np.full(count, base, np.uint64)]))
    up, down = _powers
    total = np.cumsum(np.r_[np.uint64(0), _BYTE[data] * up[:len(data)]])
    h = (total[size:] - total[:-size]) * down[:len(data) - size + 1]
    h = (h ^ h >> np.uint64(32)) * np.uint64(0x94D049BB133111EB)
    return h ^ h >> np.uint64(29)


def _segments(data: np.ndarray, cuts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of strings with one anchor: number of their part, first byte, byte after them, and the anchor's hash."""
    size = length // 2
    hashes = _anchor_hashes(data, size)
    place = np.uint64((1 << _PLACE_BITS) - 1)
    least, width, reach = hashes & ~place | np.arange(len(hashes), dtype=np.uint64), length - size + 1, 1
    while 2 * reach <= width:
        least, reach = np.minimum(least[:-reach], least[reach:]), 2 * reach
    least = np.minimum(least[:len(data) - length + 1], least[width - reach:]) & place
    part = np.repeat(np.arange(len(cuts) - 1), np.diff(cuts))[:len(least)]
    inside = np.flatnonzero(np.arange(len(least)) + length <= cuts[part + 1])
    anchor, part = least[inside].astype(np.int64), part[inside]
    first = np.flatnonzero(np.r_[True, (np.diff(anchor) != 0) | (np.diff(part) != 0)])
    last = np.r_[first[1:], len(inside)] - 1
    return part[first], inside[first], inside[last] + length, hashes[anchor[first]]


class _Sent:
    """What a task has sent so far: sorted keys, each with a value."""

    def __init__(self):
        self.keys, self.values = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def get(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each key is known, and its value."""
        if not len(self.keys):
            return np.zeros(len(keys), bool), np.zeros(len(keys), np.int64)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return self.keys[at] == keys, self.values[at]

    def put(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Remember sorted, distinct keys; a known key takes the new value."""
        if len(self.keys) > REMEMBERED:
            self.keys, self.values = self.keys[:0], self.values[:0]
        known, _ = self.get(keys)
        self.values[np.searchsorted(self.keys, keys[known])] = values[known]
        at = np.searchsorted(self.keys, keys[~known])
        self.keys, self.values = np.insert(self.keys, at, keys[~known]), np.insert(self.values, at, values[~known])


def _number(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Hashes cut to a bucket's number and ``HASH_BITS`` more bits."""
    return (hashes >> np.uint64(64 - bits - HASH_BITS)).astype(np.int64)


def _shared_anchors(docs: DataFrame, length: int, bits: int) -> DataFrame:
    """Anchors of each document that other documents have too: id (its key), anchors."""
    low = (1 << HASH_BITS) - 1

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent = _Sent()
        for batch in batches:
            keys = batch["key"].to_numpy()
            for data, text, _, cuts in _pieces(list(text_bytes(batch["text"])), length):
                part, _, _, hashes = _segments(data, cuts, length)
                anchors = _number(hashes, bits)
                order, first = buckets.runs(anchors)
                anchors, doc = anchors[order], keys[text[part[order]]]
                each, counts = anchors[first], np.diff(np.r_[first, len(order)])
                known, by = sent.get(each.view(np.uint64))
                least = np.minimum.reduceat(doc, first)
                several = (least != np.maximum.reduceat(doc, first)) | known & (by != least)
                yield buckets.sent(each[~known] >> HASH_BITS, least[~known], (each[~known] & low).astype(np.uint32))
                # What documents of this task share is settled: negative buckets only pass through.
                here = np.repeat(several, counts)
                anchors, doc = np.r_[anchors[here], each[several & known]], np.r_[doc[here], by[several & known]]
                yield buckets.sent(-1 - (anchors >> HASH_BITS), doc, (anchors & low).astype(np.uint32))
                sent.put(each[~known].view(np.uint64), least[~known])

    def meet(bucket: int, doc: np.ndarray, found: np.ndarray) -> pa.Table:
        if bucket >= 0:
            order, first = buckets.runs(found)
            doc, found = doc[order], found[order]
            hit = np.repeat(np.minimum.reduceat(doc, first) != np.maximum.reduceat(doc, first), np.diff(np.r_[first, len(order)]))
            doc, found = doc[hit], found[hit]
        return buckets.answered(doc, found.astype(np.int64) | (bucket if bucket >= 0 else -1 - bucket) << HASH_BITS, bits)

    met = buckets.solved(docs.mapInArrow(probe, buckets.schema(2)), [np.int64, np.uint32], meet, buckets.schema(2))
    return buckets.by_document(met, np.int64, "anchors", "long")


def _contents(data: np.ndarray, start: np.ndarray, stop: np.ndarray, width: int) -> np.ndarray:
    """The bytes of each segment, filled up with END."""
    at = start[:, None] + np.arange(width)
    return np.where(at < stop[:, None], data[np.minimum(at, len(data) - 1)], np.uint8(END))


def _digests(contents: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    words = contents.view(np.uint64)
    out = []
    for factors in _WORD:
        h = words * factors[:words.shape[1]]
        h = (h ^ h >> np.uint64(31)) * factors[-words.shape[1]:]
        h = h.sum(1, dtype=np.uint64)
        out.append((h ^ h >> np.uint64(32)) * np.uint64(0xBF58476D1CE4E5B9))
    return out[0], out[1]


def _covered(start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """A span of a text as one number."""
    return start.astype(np.int64) << 32 | (stop - start).astype(np.int64)


def _repeated(bucket_docs: np.ndarray, starts: np.ndarray, contents: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Segments that repeat strings of documents with a smaller id: number of the segment, span of its text."""
    order, first = buckets.runs(*_digests(contents))
    which = np.empty(len(order), np.int64)
    which[order] = np.repeat(np.arange(len(first)), np.diff(np.r_[first, len(order)]))
    least = np.minimum.reduceat(bucket_docs[order], first)
    distinct = contents[order[first]]
    sizes = (distinct != END).sum(1)
    text = distinct[np.arange(distinct.shape[1]) <= sizes[:, None]]  # each with one END
    begins = np.cumsum(sizes + 1) - sizes - 1
    strings = sizes - length + 1
    # The smallest document with each string, in order of the suffixes.
    at = np.repeat(begins - (np.cumsum(strings) - strings), strings) + np.arange(int(strings.sum()))
    doc = np.full(len(text), np.iinfo(np.int64).max)
    doc[at] = np.repeat(least, strings)
    places = sorted_rotations(text, length)
    groups = np.flatnonzero(group_starts(text, places, length))
    doc[places] = np.repeat(np.minimum.reduceat(doc[places], groups), np.diff(np.r_[groups, len(places)]))
    # Back to the segments of all documents.
    count = strings[which]
    segment = np.repeat(np.arange(len(which)), count)
    inside = np.arange(len(segment)) - np.repeat(np.cumsum(count) - count, count)
    again = doc[begins[which[segment]] + inside] < bucket_docs[segment]
    edge = np.r_[True, segment[1:] != segment[:-1]]
    opens = np.flatnonzero(again & (edge | ~np.r_[False, again[:-1]]))
    closes = np.flatnonzero(again & (np.r_[edge[1:], True] | ~np.r_[again[1:], False]))
    return segment[opens], _covered(starts[segment[opens]] + inside[opens], starts[segment[opens]] + inside[closes] + length)


def _by_anchor(share: np.ndarray) -> Iterator[np.ndarray]:
    """Segments in groups of about ``SEGMENTS_AT_ONCE`` or one share of the anchors; all with one anchor stay together."""
    order, first = buckets.runs(share)
    start = 0
    for stop in [*first[1:].tolist(), len(order)]:
        if stop - start >= SEGMENTS_AT_ONCE or stop == len(order):
            yield order[start:stop]
            start = stop


def _spans(docs: DataFrame, length: int, anchor_bits: int, bits: int) -> DataFrame:
    """Spans of each document that repeat an earlier one: id (its key), spans.

    ``docs`` has key, id, text and anchors, which are hashes cut by ``anchor_bits``; 2**bits buckets take the segments.
    """
    width = -(-(2 * length - length // 2 + 1) // 8) * 8

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent = _Sent()
        for batch in batches:
            keys, ids = batch["key"].to_numpy(), batch["id"].to_numpy()
            ends, anchors = batch["anchors"].offsets.to_numpy(), batch["anchors"].values.to_numpy()
            for data, text, place, cuts in _pieces(list(text_bytes(batch["text"])), length):
                part, start, stop, hashes = _segments(data, cuts, length)
                numbers = _number(hashes, anchor_bits)
                near = np.flatnonzero(np.isin(numbers, anchors[ends[text[0]]:ends[text[-1] + 1]]))
                for k in range(0, len(near), 1 << 15):
                    some = near[k:k + (1 << 15)]
                    own = _contents(data, start[some], stop[some], width)
                    row = text[part[some]]
                    at = (start[some] - cuts[part[some]] + place[part[some]]).astype(np.uint32)
                    one, _ = _digests(own)
                    order, first = buckets.runs(one)
                    each = one[order[first]]
                    known, by = sent.get(each)
                    least = np.minimum.reduceat(ids[row[order]], first)
                    least = np.where(known, np.minimum(by, least), least)
                    sent.put(each, least)
                    # Of equal segments in this task, all but those of the smallest document are settled.
                    later = np.empty(len(some), bool)
                    later[order] = ids[row[order]] > np.repeat(least, np.diff(np.r_[first, len(order)]))
                    number, on = (hashes[some] >> np.uint64(56 - bits)).astype(np.int64), ~later
                    bucket, share = number >> 8, number.astype(np.uint8)
                    yield buckets.sent(bucket[on], ids[row[on]], keys[row[on]], at[on], share[on], own[on].view(f"V{width}").ravel())
                    yield buckets.sent(-1 - bucket[later], ids[row[later]], keys[row[later]], at[later], share[later],
                                       (stop - start)[some][later].astype(np.uint8 if width < 256 else np.uint32))

    def meet(bucket: int, doc: np.ndarray, key: np.ndarray, start: np.ndarray, share: np.ndarray,
             contents: np.ndarray) -> pa.Table:
        if bucket < 0:
            size = contents if width < 256 else contents.view(np.uint32)
            return buckets.answered(key, _covered(start, start + size.astype(np.int64)), bits)
        found, contents = [], contents.reshape(-1, width)
        for some in _by_anchor(share):
            segment, spans = _repeated(doc[some], start[some].astype(np.int64), contents[some], length)
            found.append((key[some[segment]], spans))
        return buckets.answered(*map(np.concatenate, zip(*found)), bits)

    met = buckets.solved(docs.mapInArrow(send, buckets.schema(5)), [np.int64, np.int64, np.uint32, np.uint8, np.uint8], meet,
                         buckets.schema(2))
    return buckets.by_document(met, np.int64, "spans", "long")


def without_repeated_bytes(docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col``, kept (the bytes that stay), n_bytes, n_removed, n_spans.

    A byte of the UTF-8 text goes if it lies in ``length`` bytes that also stand in
    a document with a smaller id; what to remove is decided on the input alone.
    ``n_spans`` counts the runs removed.  What stays is binary, as a cut may fall
    inside a character.  Ids are integers.  A null id keeps its text, rows with the
    same id never repeat one another, null texts are empty.  Other columns are not
    read.
    """
    ident, text = F.col(id_col).cast("long"), F.col(text_col)
    # Rows are found again by their content, which tells apart different texts that share an id.
    rows = docs.select(ident.alias("id"), text.alias("text"), F.xxhash64(ident, text).alias("key"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = buckets.bucket_bits(size // (length // 4))
    known = rows.filter(F.col("id").isNotNull() & (F.octet_length("text") >= length))
    anchors = stored(_shared_anchors(known.select("key", "text"), length, bits), "suffix-anchors")
    segments = anchors.agg(F.sum(F.size("anchors"))).first()[0] or 0
    segment_bits = buckets.bucket_bits(segments * buckets.RECORDS_PER_BUCKET // SEGMENTS_PER_BUCKET)
    spans = stored(_spans(known.join(anchors.withColumnRenamed("id", "key"), "key"), length, bits, segment_bits), "suffix-spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends, every = batch["spans"].offsets.to_numpy(), batch["spans"].values.to_numpy()
            kept, figures = [], []
            for k, data in enumerate(text_bytes(batch["text"])):
                some = every[ends[k]:ends[k + 1]]
                change = np.zeros(len(data) + 1, np.int32)
                np.add.at(change, some >> 32, 1)
                np.add.at(change, (some >> 32) + (some & 0xFFFFFFFF), -1)
                gone = np.cumsum(change)[:-1] > 0
                kept.append(data[~gone].tobytes())
                figures.append((len(data), int(gone.sum()), int((gone & ~np.r_[False, gone[:-1]]).sum())))
            columns = np.array(figures, np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(kept, pa.binary()), *map(pa.array, columns)],
                                             ["id", "kept", "n_bytes", "n_removed", "n_spans"])

    return (rows.join(spans.withColumnRenamed("id", "key"), "key", "left")
            .select("id", "text", F.coalesce("spans", F.array().cast("array<long>")).alias("spans"))
            .mapInArrow(cut, "id long, kept binary, n_bytes long, n_removed long, n_spans long").withColumnRenamed("id", id_col))


def document_substrings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without strings of 50 bytes or more that an earlier one has; what stays as SHA-256."""
    return without_repeated_bytes(read_documents(spark, tables_dir)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
