"""Importance resampling against plain CRCs of every n-gram, odd rows included."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np

from dukaflow.llm import resampling

# "id" and "part" are columns that clash with the operator's own.
SCHEMA = "doc_id long, text string, id string, part int"
WORD = re.compile("[0-9a-z\u0080-\U0010ffff]+")


def _features(text: str | None) -> tuple[int, list[int]]:
    words = WORD.findall("".join(c.lower() if c < "\x80" else c for c in text or ""))
    return len(words), [zlib.crc32(x.encode()) % 10000 for x in words + [" ".join(p) for p in zip(words, words[1:])]]


def _texts() -> list[str | None]:
    # Invented words, with separators of all kinds and a word of more than 4096 bytes.
    rng = random.Random(12)
    words = ["".join(rng.choice("abXYé9") for _ in range(rng.randint(1, 7))) for _ in range(80)]
    return [*(rng.choice([" ", "-", "\n"]).join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(60)),
            None, "", " . ", "Ünit É", "a", " ".join(["w" * 9000, "ab"] * 12), words[0] + " " + words[1], words[0] + " " + words[1]]


def test_resampling(spark):
    docs, target = _texts(), [*_texts()[:4], None]
    found = [_features(t) for t in docs]
    ours, theirs = Counter(b for _, f in found for b in f), Counter(b for t in target for b in _features(t)[1])
    size, wanted = sum(ours.values()) + 10000, sum(theirs.values()) + 10000
    gain = [math.floor(1000 * math.log((theirs[b] + 1) * size / ((ours[b] + 1) * wanted))) for b in range(10000)]
    want = {}
    for i, (n, f) in enumerate(found):
        weight = math.floor(sum(gain[b] for b in f) / len(f)) if f else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        want[i] = [len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    long = sorted((i for i, (n, _) in enumerate(found) if n >= 20), key=lambda i: (-want[i][2], i))
    for rank, i in enumerate(long[:len(long) * 25 // 100], 1):
        want[i][3] = rank
    rows = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(docs)], SCHEMA).repartition(5)
    got = resampling.resample(rows, spark.createDataFrame([(t,) for t in target], "text string"))
    assert {r.doc_id: [r.n_features, r.weight, r.score, r["rank"]] for r in got.collect()} == want


def test_shift_of_any_length():
    rng = random.Random(5)
    for n in (0, 1, 63, 64, 65, 4095, 4096, 300_000):
        a, b = rng.randbytes(9), rng.randbytes(n)
        moved = resampling.shifted(np.array([zlib.crc32(a)], np.uint32), np.array([n]))[0]
        assert int(moved) ^ zlib.crc32(b) == zlib.crc32(a + b)


def test_no_rows_and_null_ids(spark):
    target = spark.createDataFrame([], "text string")
    assert resampling.resample(spark.createDataFrame([], SCHEMA), target).collect() == []
    rows = [(None, "a b", "x", 1), (None, None, "x", 1), (3, "a b", "x", 1), (3, "a b", "x", 1)]
    got = resampling.resample(spark.createDataFrame(rows, SCHEMA), target, percent=50, least_words=2).collect()
    assert sorted(r["rank"] or 0 for r in got) == [0, 0, 0, 1] and len({r.score for r in got if r.doc_id == 3}) == 1
