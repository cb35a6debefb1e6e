"""Token ids of whole batches of texts from a byte-level BPE tokenizer file."""

from __future__ import annotations

import functools

import numpy as np
from tokenizers import Tokenizer

from dukaflow.llm.hashing import IS_SPACE, span_hashes

# Texts are tokenized together up to about this many bytes.
GROUP_BYTES = 4 << 20
# Pieces whose ids a process remembers; it forgets them all when there are more.
REMEMBERED = 1 << 21


class BatchTokenizer:
    """Tokenizes each distinct word once and remembers its ids.

    Byte-level BPE never joins a word with the white space after it, so a text
    may be cut before white space and its pieces tokenized in any company.  A cut
    needs to be certain: the character before it must not itself be white space
    of some other script.  Texts of many words are mostly repeated pieces, and
    tokenizing only new ones does a small part of the work.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        vocabulary = self._tokenizer.get_vocab(with_added_tokens=True)
        self._width = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, i in vocabulary.items():
            self._width[i] = len(token)  # one character stands for one byte
        self._forget()

    def _forget(self) -> None:
        # By ascending hash of a piece: where its ids begin in _ids, and how many it has.
        self._hashes, self._begins, self._counts = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self._ids = np.zeros(0, np.uint32)

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def ids(self, texts: list[np.ndarray]) -> list[np.ndarray]:
        """Ids of each UTF-8 text, as unsigned 32-bit arrays."""
        out, group, held = [], [], 0
        for text in texts:
            group.append(text)
            held += len(text)
            if held >= GROUP_BYTES:
                out += self._group(group)
                group, held = [], 0
        return out + self._group(group)

    def _group(self, texts: list[np.ndarray]) -> list[np.ndarray]:
        data = np.concatenate([np.zeros(0, np.uint8), *texts])
        if not len(data):
            return [np.zeros(0, np.uint32) for _ in texts]
        text_ends = np.cumsum([len(t) for t in texts])
        starts = np.zeros(len(data), bool)
        # Before white space, after an ASCII character or one of the two-byte letters.
        one, two = np.r_[np.uint8(32), data[:-1]], np.r_[np.uint8(0), np.uint8(0), data[:-2]]
        after = (one < 128) & ~IS_SPACE[one] | (two >= 0xC3) & (two < 0xE0)
        starts[IS_SPACE[data] & after] = True
        starts[np.r_[0, text_ends[:-1]][np.r_[0, text_ends[:-1]] < len(data)]] = True
        first = np.flatnonzero(starts)
        last = np.r_[first[1:], len(data)]
        hashes, sample, piece = np.unique(span_hashes(data, first, last), return_index=True, return_inverse=True)
        if len(self._hashes) > REMEMBERED:
            self._forget()
        at = np.searchsorted(self._hashes, hashes)
        new = np.r_[self._hashes, np.uint64(0)][at] != hashes
        new[at == len(self._hashes)] = True
        if new.any():
            counts, ids = self._distinct(data, first[sample[new]], last[sample[new]])
            self._hashes = np.insert(self._hashes, at[new], hashes[new])
            self._counts = np.insert(self._counts, at[new], counts)
            self._begins = np.insert(self._begins, at[new], np.cumsum(counts) - counts + len(self._ids))
            self._ids = np.concatenate([self._ids, ids])
            at = np.searchsorted(self._hashes, hashes)
        # Lay the ids of each piece where the text has it.
        piece = at[piece]
        lengths = self._counts[piece]
        ends = np.cumsum(lengths)
        every = self._ids[np.arange(int(ends[-1])) + np.repeat(self._begins[piece] - (ends - lengths), lengths)]
        upto = np.r_[0, ends][np.searchsorted(first, text_ends)]
        return [every[a:b] for a, b in zip(np.r_[0, upto[:-1]], upto)]

    def _distinct(self, data: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of ids of each piece, and all their ids in order."""
        end, before = data[last - 1], data[np.maximum(last - 2, 0)]
        # Pieces that start with white space and surely end without can stand in one text.
        joins = IS_SPACE[data[first]] & ((end < 128) & ~IS_SPACE[end] | (end >= 128) & (before >= 0xC3) & (before < 0xE0))
        joined = np.flatnonzero(joins)
        found: list[np.ndarray] = [np.zeros(0, np.uint32)] * len(first)
        for k in range(0, len(joined), 4096):
            some = joined[k:k + 4096]
            text = b"".join(data[a:b].tobytes() for a, b in zip(first[some].tolist(), last[some].tolist()))
            ids = self._encode([text.decode()])[0]
            cuts = np.searchsorted(np.cumsum(self._width[ids]), np.cumsum(last[some] - first[some]), side="left") + 1
            for i, a, b in zip(some.tolist(), [0, *cuts[:-1].tolist()], cuts.tolist()):
                found[i] = ids[a:b]
        alone = np.flatnonzero(~joins).tolist()
        for i, ids in zip(alone, self._encode([data[first[i]:last[i]].tobytes().decode() for i in alone])):
            found[i] = ids
        return np.array([len(x) for x in found], np.int64), np.concatenate(found)


@functools.lru_cache(maxsize=2)
def batch_tokenizer(path: str) -> BatchTokenizer:
    """One tokenizer per file and Python process."""
    return BatchTokenizer(path)
