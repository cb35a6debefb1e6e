"""Hashes of words and byte n-grams, a whole text at a time, for Arrow functions."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# A long text is worked through in pieces of about this many bytes.
PIECE = 1 << 20

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[32, 9, 10, 11, 12, 13]] = True

_rng = np.random.default_rng(20240229)
# Random odd multipliers per byte value and per place in a word.
_BYTE = _rng.integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACE = _rng.integers(0, 1 << 63, 1 << 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
# Of longer words, every further stretch of as many bytes has a factor of its own.
_STRETCH = np.r_[np.uint64(1), _rng.integers(0, 1 << 63, (1 << 15) - 1, dtype=np.uint64) * np.uint64(2) + np.uint64(1)]


def text_bytes(column: pa.Array) -> Iterator[np.ndarray]:
    """UTF-8 bytes of each value, without copying; null as empty."""
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, places, data = column.buffers()
    at = np.frombuffer(places, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1]
    every = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    for start, end in zip(at[:-1].tolist(), at[1:].tolist()):
        yield every[start:end]


def pieces(text: np.ndarray, size: int = PIECE) -> Iterator[tuple[int, int]]:
    """Consecutive spans that cover ``text``, each but the last ending after white space.

    A span exceeds ``size`` only by the rest of a word that is longer than that.
    """
    start = 0
    while len(text) - start > size:
        blanks, end = np.flatnonzero(IS_SPACE[text[start:start + size]]), start + size
        while not len(blanks) and end < len(text):
            blanks, end = np.flatnonzero(IS_SPACE[text[end:end + size]]) + end - start, end + size
        if not len(blanks):
            break
        end = start + int(blanks[-1]) + 1
        yield start, end
        start = end
    yield start, len(text)


def text_groups(texts: list[np.ndarray], size: int = PIECE) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts with about ``size`` bytes together, or one longer text."""
    first, held = 0, 0
    for k, text in enumerate(texts):
        if held and held + len(text) > size:
            yield first, k
            first, held = k, 0
        held += len(text) + 1
    if first < len(texts):
        yield first, len(texts)


def joined_word_hashes(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts in order, and the number of words of each text."""
    data = np.frombuffer(b"\n".join(t.tobytes() for t in texts), np.uint8)
    hashes, starts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for start, end in pieces(data):
        first, last = word_spans(data[start:end])
        hashes.append(span_hashes(data[start:end], first, last))
        starts.append(first + start)
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    return np.concatenate(hashes), np.diff(np.searchsorted(np.concatenate(starts), text_ends), prepend=0)


def word_spans(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte of each word and the byte after it."""
    inside = np.zeros(len(text) + 2, np.int8)
    inside[1:-1] = ~IS_SPACE[text]
    edges = np.flatnonzero(np.diff(inside))
    return edges[0::2], edges[1::2]


def word_hashes(text: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, in order."""
    return span_hashes(text, *word_spans(text))


def span_hashes(text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each non-empty span; spans are in order and don't overlap."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    place = np.arange(int(lengths.sum())) - np.repeat(first, lengths)
    data = text[place + np.repeat(starts, lengths)]
    factor = _PLACE[place & 0xFFFF]
    if lengths.max() > len(_PLACE):
        factor *= _STRETCH[place >> 16]
    h = np.add.reduceat(_BYTE[data] * factor, first) + lengths.astype(np.uint64)
    return (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


def ngram_buckets(text: np.ndarray, start: int, end: int, sizes: range, bits: int) -> Iterator[np.ndarray]:
    """Buckets, of 2**bits, of the byte n-grams that start in text[start:end], by n."""
    part = text[start:end + sizes[-1] - 1].astype(np.uint32)
    h = np.zeros(len(part) + 1, np.uint32)
    for n in range(1, sizes[-1] + 1):
        h = h[:max(0, len(part) - n + 1)] * np.uint32(0x01000193) + part[n - 1:] + np.uint32(n)
        if n in sizes:
            yield ((h[:end - start] * np.uint32(0x9E3779B1)) >> np.uint32(32 - bits)).astype(np.intp)
