"""Repeated byte strings against brute force, odd rows included."""

from __future__ import annotations

import random

import numpy as np
import pytest

from dukaflow.llm import suffix_dedup

# "id" and "key" are columns that clash with the operator's own.
SCHEMA = "doc_id long, text string, id string, key int"


def _texts() -> list[str | None]:
    # Invented texts: random letters, copies, shared passages, repetitions within a text and odd texts.
    rng = random.Random(11)
    some = ["".join(rng.choice("abcé ") for _ in range(rng.randint(30, 900))) for _ in range(30)]
    passage = "".join(rng.choice("xyzß") for _ in range(70))
    return [*some, some[0], some[3][5:200], *(t[:40] + passage + t[60:] for t in some[5:15]), None, "", "a" * 49, "a" * 50, "a" * 3000,
            "b" + "a" * 60, "ab" * 400, "a" * 3000, None]


def _expected(rows: list[tuple]) -> list[tuple]:
    first: dict[bytes, int] = {}
    texts = sorted((i, (t or "").encode()) for i, t, *_ in rows)
    for i, t in texts:
        for k in range(len(t) - 49):
            first.setdefault(t[k:k + 50], i)
    out = []
    for i, t in texts:
        gone = np.zeros(len(t), bool)
        for k in range(len(t) - 49):
            if first[t[k:k + 50]] < i:
                gone[k:k + 50] = True
        spans = int((gone & ~np.r_[False, gone[:-1]]).sum()) if len(t) else 0
        out.append((i, np.frombuffer(t, np.uint8)[~gone].tobytes(), len(t), int(gone.sum()), spans))
    return out


@pytest.mark.parametrize("piece", [1 << 20, 700])
def test_repeated_bytes(spark, monkeypatch, piece):
    monkeypatch.setattr(suffix_dedup, "PIECE", piece)  # long texts are then worked through in parts
    monkeypatch.setattr(suffix_dedup, "SEGMENTS_AT_ONCE", 50)
    rows = [(i, t, "x", 1) for i, t in enumerate(_texts())]
    random.Random(1).shuffle(rows)
    got = suffix_dedup.without_repeated_bytes(spark.createDataFrame(rows, SCHEMA).repartition(4))
    assert sorted((r.doc_id, bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in got.collect()) == _expected(rows)


def test_null_and_repeated_ids_and_no_rows(spark):
    text = "".join(random.Random(3).choice("abcdef") for _ in range(80))
    rows = [(None, text, "x", 1), (5, text, "x", 1), (5, text, "x", 1), (5, text + "z", "x", 1), (7, "q" + text, "x", 1)]
    got = suffix_dedup.without_repeated_bytes(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in got) == [(0, 0), (5, 0), (5, 0), (5, 0), (7, 80)]
    assert suffix_dedup.without_repeated_bytes(spark.createDataFrame([], SCHEMA)).collect() == []


def test_groups_share_the_given_length():
    rng = np.random.default_rng(2)
    text = np.append(rng.integers(97, 100, 600), 255).astype(np.uint8)
    text[300:400] = text[100:200]
    ring = text.tobytes() * 2
    order = suffix_dedup.sorted_rotations(text, 20)
    assert sorted(order.tolist()) == list(range(len(text)))
    starts = suffix_dedup.group_starts(text, order, 20)
    heads = [ring[i:i + 20] for i in order.tolist()]
    assert heads == sorted(heads)
    assert starts.tolist() == [True, *(a != b for a, b in zip(heads, heads[1:]))]
