"""The prefix tree of conversations against brute force, odd rows included."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from dukaflow.llm import prefix_trie

# "path" and "size" are columns that clash with the operator's own.
SCHEMA = "conv_id long, turn int, role string, text string, path string, size int"


def _conversations() -> dict[int, list[tuple[str | None, str | None]]]:
    # Invented turns: many shared beginnings, one conversation that many repeat, one long one and one without turns.
    rng = random.Random(13)
    turns = [(rng.choice(["user", None, ""]), rng.choice([None, "", "é" * 7, "ab", "abc", "hi there"])) for _ in range(9)]
    out = {i: [rng.choice(turns) for _ in range(rng.randint(1, 5))] for i in range(150)}
    out |= {i: turns[:3] for i in range(200, 260)}
    return out | {300: [turns[k % 9] for k in range(500)], 301: [], 302: turns[:3] + turns[:1]}


def _expected(conversations: dict) -> list[tuple]:
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for i, turns in sorted(conversations.items()):
        path = tuple((r or "", t or "") for r, t in turns)
        ends[path].append(i)
        for k in range(len(path) + 1):
            members[path[:k]].append(i)
            if k:
                children[path[:k - 1]].add(path[:k])
    leaves, saved = defaultdict(int), defaultdict(int)
    for node in sorted(members, key=len, reverse=True):
        leaves[node] += not children[node]
        saved[node] += (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        if node:
            leaves[node[:-1]] += leaves[node]
            saved[node[:-1]] += saved[node]
    return sorted((members[n][0], len(n), members[n[:-1]][0] if n else -1, len(members[n]), len(children[n]), leaves[n], saved[n],
                   hashlib.sha256(",".join(map(str, ends[n])).encode()).hexdigest()) for n in members)


@pytest.mark.parametrize("shards", [1, 13])
def test_nodes(spark, shards):
    conversations = _conversations()
    rows = [(i, k, r, t, "x", 1) for i, turns in conversations.items() for k, (r, t) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    before = {c: spark.conf.get(c) for c in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", shards)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = prefix_trie.prefix_nodes(spark.createDataFrame(rows, SCHEMA),
                                       spark.createDataFrame([(i,) for i in conversations], "conv_id long")).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sorted((r[0], r[1], -1 if r[2] is None else r[2], *r[3:]) for r in got) == _expected(conversations)


def test_null_turns_come_first_and_rows_without_id_are_left_out(spark):
    rows = [(1, 2, "a", "x", "", 0), (1, None, "b", "yy", "", 0), (None, 1, "a", "x", "", 0), (1, 2, "a", "x", "", 0), (2, 1, "b", "yy", "", 0)]
    got = {r.depth: (r.n_convs, r.saved_tokens) for r in prefix_trie.prefix_nodes(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {0: (2, 2), 1: (2, 2), 2: (1, 0), 3: (1, 0)}
    assert prefix_trie.prefix_nodes(spark.createDataFrame([], SCHEMA)).collect() == []


def test_double_array_keeps_edges_apart():
    rng, tree, edges = np.random.default_rng(3), prefix_trie.DoubleArray(600), {}
    parents = np.array([0])
    for _ in range(4):
        labels = [np.sort(rng.choice(600, n, replace=False)) for n in rng.choice([1, 1, 2, 3, 400], len(parents))]
        owners, flat = np.repeat(parents, [len(x) for x in labels]), np.concatenate(labels)
        slots = tree.add(owners, flat)
        edges |= dict(zip(zip(owners.tolist(), flat.tolist()), slots.tolist()))
        parents = np.sort(rng.choice(slots, min(len(slots), 20), replace=False))
    assert len(set(edges.values())) == len(edges)
    assert all(tree.child(p, x) == edges.get((p, x), -1) for p in {p for p, _ in edges} for x in range(600))
