"""Corpus operators against brute force, round trips and held-out rows, odd rows included."""

from __future__ import annotations

import hashlib
import random
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dukaflow.llm import (buckets, exact_dedup, language, line_dedup, mixing, neighbours, packing, quality, sharding,
                          simhash, substring_dedup, tokens)
from dukaflow.llm.components import components

SCHEMA = "doc_id long, text string, lang string, source string, size int, id string, n long"


def _texts() -> list[str | None]:
    # Invented words: random sentences, copies, near copies, shared passages and odd texts.
    rng = random.Random(4)
    words = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 6))) for _ in range(400)]
    long = [" ".join(rng.choice(words) for _ in range(rng.randint(5, 120))) for _ in range(60)]
    passage = " ".join(rng.choice(words) for _ in range(30))
    near = [long[0] + " " + rng.choice(words) for _ in range(10)]
    spaced = [long[1].replace(" ", "\t \n"), long[1]]
    return [*long, *long[:9], *near, *spaced, *(f"{t} {passage} {t}" for t in long[20:35]), None, "", " \n", "a",
            " x  　", "x " * 3000, "<|endoftext|> b", None]


@pytest.fixture(scope="module")
def rows():
    sources = ["b", None, "a", "b", "b"]
    return [(i, t, "en", sources[i % 5], 1, "x", 2) for i, t in enumerate(_texts())]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture
def small_buckets(monkeypatch):
    monkeypatch.setattr(buckets, "RECORDS_PER_BUCKET", 2000)


def test_exact_copies(docs, rows):
    groups: dict[bytes, list[int]] = {}
    clean = {r[0]: exact_dedup_text(r[1]) for r in rows}
    for i, t in clean.items():
        groups.setdefault(t, []).append(i)
    want = {i: (min(groups[t]), len(groups[t]), min(groups[t]) == i, hashlib.sha256(t).hexdigest()) for i, t in clean.items()}
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in exact_dedup.copy_groups(docs).collect()}
    assert got == want
    kept = exact_dedup.without_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)


def exact_dedup_text(text: str | None) -> bytes:
    out = bytearray()
    for b in (text or "").encode():
        space = b == 32 or 9 <= b <= 13
        if not (space and out[-1:] == b" " and last):
            out.append(32 if space else b)
        last = space
    return bytes(out)


def test_passages(docs, rows, small_buckets):
    words = {r[0]: (r[1] or "").encode().split() for r in rows}
    first: dict[tuple, int] = {}
    for i, w in sorted(words.items()):
        for k in range(len(w) - 12):
            first.setdefault(tuple(w[k:k + 13]), i)
    got = {r.doc_id: r for r in substring_dedup.without_repeats(docs).collect()}
    assert len(got) == len(words)
    for i, w in words.items():
        gone = {j for k in range(len(w) - 12) if first[tuple(w[k:k + 13])] < i for j in range(k, k + 13)}
        assert got[i].text.encode() == b" ".join(x for k, x in enumerate(w) if k not in gone)
        assert (got[i].n_words, got[i].n_removed) == (len(w), len(gone))


def test_near_copies(docs, rows, small_buckets):
    prints = {}
    for i, t, *_ in rows:
        w = (t or "").encode().lower().split()
        h = [xxhash.xxh64_intdigest(b" ".join(w[k:k + 4]), 42) for k in range(max(1, len(w) - 3))] if w else [0]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))
    root = {i: i for i in prints}
    for _ in prints:
        new = {i: min(root[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4) for i in prints}
        if new == root:
            break
        root = new
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_copies(docs).collect()}
    assert got == {i: (f"{prints[i]:016x}", root[i]) for i in prints}


def test_variants_meet_for_any_four_bits():
    masks, rng = simhash._masks(4), random.Random(2)
    for _ in range(300):
        a = rng.getrandbits(64)
        b = a ^ sum(1 << i for i in rng.sample(range(64), rng.randint(0, 4)))
        assert any({a & kept ^ int(f) for f in flips} & {b & kept ^ int(f) for f in flips} for kept, flips in masks)


def test_chains_of_fingerprints_are_linked(spark):
    # Every chain grows three bits at a time, both from fingerprints below and from above 2**63.
    rng = random.Random(5)
    chains = []
    for top in (0, 1 << 63) * 3:
        start, bits = top | rng.getrandbits(63), rng.sample(range(63), 12)
        chains.append([start ^ sum(1 << b for b in bits[:k]) for k in range(0, 13, 3)])
        chains[-1] += [start ^ 1 << b for b in bits]
    signed = [{p - (p >> 63 << 64) for p in chain} for chain in chains]
    prints = spark.createDataFrame([(p,) for chain in signed for p in chain], "print long")
    root = {r.node: r.root for r in components(simhash.near_links(prints)).collect()}
    assert {p: root.get(p, p) for chain in signed for p in chain} == {p: min(chain) for chain in signed for p in chain}


def test_packing_round_trip(docs, rows):
    plain = Tokenizer.from_file(packing.default_tokenizer())
    ids = {r[0]: plain.encode(r[1] or "", add_special_tokens=False).ids + [1] for r in rows}
    pieces = packing.pack(docs, length=256)
    found: dict[int, list] = {}
    for p in sorted(pieces.collect(), key=lambda p: (p.doc_id, p.start)):
        part = np.frombuffer(p.ids, "<u4").tolist()
        assert len(part) == p.length and p.start == len(found.setdefault(p.doc_id, [])) and p.doc_tokens == len(ids[p.doc_id])
        found[p.doc_id] += part
    assert found == ids
    whole = packing.sequences(pieces, 256).orderBy("sequence_id").collect()
    total = sum(map(len, ids.values()))
    assert [s.tokens for s in whole] == [256] * (total // 256) + [total % 256] * (total % 256 > 0)
    assert all(len(s.ids) == 1024 for s in whole)


def test_shards(docs, rows):
    got = sharding.byte_shards(docs, 4).toPandas()
    size = {r[0]: len((r[1] or "").encode()) + 1 for r in rows}
    assert dict(zip(got.doc_id, got["size"])) == size
    assert {r[0]: zlib.crc32((r[1] or "").encode()) for r in rows} == dict(zip(got.doc_id, got.text_crc32))
    target = sum(size.values()) / 4
    for _, shard in got.groupby("shard"):
        assert sorted(shard.slot) == list(range(len(shard)))
        assert abs(shard["size"].sum() - target) <= max(size.values())


def test_mix(docs, spark):
    got = mixing.copies(docs).toPandas()
    again = mixing.copies(docs.repartition(3)).toPandas()
    assert dict(zip(got.doc_id, got.copies)) == dict(zip(again.doc_id, again.copies))
    assert len(got) == docs.count() and got.copies.between(0, 3).all()
    sizes = got.groupby("target").agg(source=("source_size", "first"))
    total = got["size"].sum()
    assert sizes.index.values.sum() == pytest.approx(total)
    assert (sizes.index.values <= 3 * sizes.source.values + 1e-6).all()
    for target, part in got.groupby("target"):
        assert abs((part.copies * part["size"]).sum() - target) <= part["size"].max()
    assert mixing.mixed(docs).count() == got.copies.sum()


def test_targets_reshare_what_is_above_the_limit(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), ("c", 100), (None, 190)], "source string, size long")
    got = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    # a stops at 30; the other 370 are shared 2 : 1 : 5.
    assert got == {"a": 30.0, "b": pytest.approx(92.5), "c": pytest.approx(46.25), None: pytest.approx(231.25)}


def test_repeated_lines(spark):
    # Made-up lines.
    texts = ["one\ntwo\n\nthree\nfour", "zero\none\ntwo\nthree\nfour\nfive", "one\ntwo", None, "", "three\nfour\none"]
    got = {r.doc_id: (r.text, r.n_lines, r.n_removed)
           for r in line_dedup.without_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert got == {0: (texts[0], 5, 0), 1: ("zero\nfive", 6, 4), 2: (texts[2], 2, 0), 3: (None, 0, 0), 4: ("", 1, 0),
                   5: (texts[5], 3, 0)}


def test_repeated_long_lines(spark):
    # Made-up lines.
    long, half, other = (" ".join(f"{w}{i}" for i in range(n)) for w, n in (("long", 25), ("half", 12), ("other", 12)))
    unspaced, encoded = "長" * 50, "x1" * 200
    texts = [f"{long}\n{half}\n\n{other}\nshort", f"new\n{long}", long, f"{half}\n{other}\nnew", f"{half}\nnew\n{other}",
             f"{long}\nshort\nnew", f"{unspaced}\n{encoded}", f"{encoded}\nnew\n{unspaced}", f"{long}\nshort"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.text, r.n_removed) for r in line_dedup.without_repeated_lines(docs).collect()}
    assert got == {0: (texts[0], 0), 1: ("new", 1), 2: ("", 1), 3: ("new", 2), 4: (texts[4], 0), 5: ("short\nnew", 1),
                   6: (texts[6], 0), 7: ("new", 2), 8: ("", 2)}


def test_repeated_runs_against_all_runs(spark):
    rng = random.Random(6)
    pool = [" ".join([f"w{i}"] * rng.choice([1, 4, 9, 12, 25])) for i in range(25)]  # made-up lines
    docs = [[rng.choice(pool) for _ in range(rng.randint(1, 9))] for _ in range(60)]
    seen, want = set(), {}
    for i, lines in enumerate(docs):
        gone = set()
        for a in range(len(lines)):
            for b in range(a + 1, min(a + 3, len(lines)) + 1):
                if b - a == 3 or sum(len(x.split()) for x in lines[a:b]) >= 20:
                    if tuple(lines[a:b]) in seen:
                        gone |= set(range(a, b))
                    seen.add(tuple(lines[a:b]))
        want[i] = "\n".join(x for k, x in enumerate(lines) if k not in gone)
    table = spark.createDataFrame([(i, "\n".join(x)) for i, x in enumerate(docs)], "doc_id long, text string")
    assert {r.doc_id: r.text for r in line_dedup.without_repeated_lines(table).collect()} == want


def test_neighbours(spark):
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((900, 16))
    vectors[50:60] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000, None), (1001, [0.0] * 16), (1002, [float("nan")] * 16),
                                                             (1003, [None] * 16), (1004, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = neighbours.nearest(table, table.filter("vec_id % 20 = 0"), 10).toPandas()
    assert got.vec_id.max() < 1000 and set(got.query_id) == set(range(0, 900, 20))
    hits = 0
    for query, found in got.groupby("query_id"):
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        assert found["rank"].tolist() == list(range(1, 11))
        assert np.allclose(found.score, scores[found.vec_id])
        hits += np.isin(np.lexsort((np.arange(900), -scores.round(9)))[:10], found.vec_id).sum()
    assert hits >= 0.9 * 450


@pytest.mark.parametrize("spread", ["one outlier", "log-normal"])
def test_neighbours_of_unequal_lengths(spark, spread, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 1500)
    rng = np.random.default_rng(5)
    vectors = rng.standard_normal((40, 32))[rng.integers(0, 40, 2000)] + rng.standard_normal((2000, 32)) * 0.7
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    if spread == "one outlier":
        vectors[7] *= 5
    else:
        vectors *= np.exp(rng.standard_normal(2000) * 0.5)[:, None]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = neighbours.nearest(table, table.filter("vec_id % 20 = 0"), 20).toPandas()
    hits = 0
    for query, found in got.groupby("query_id"):
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        assert len(found) == 20 and np.allclose(found.score, scores[found.vec_id])
        hits += np.isin(np.argsort(-scores)[:20], found.vec_id).sum()
    assert hits >= 0.9 * 2000


def test_language_of_held_out_texts(spark, medium):
    got = language.document_languages(spark, medium).join(
        spark.read.parquet(f"{medium}/documents.parquet").select("doc_id", "lang"), "doc_id").filter("held_out")
    assert got.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_language_of_odd_texts(docs):
    got = {r.doc_id: r for r in language.predict(docs, language.train(docs)).collect()}
    assert all((r.lang_pred == "und") == (r.score == 0.0) for r in got.values())
    assert sum(r.lang_pred == "und" for r in got.values()) == 4
    nothing = language.predict(docs, language.train(docs.filter("false")))
    assert {r.lang_pred for r in nothing.collect()} == {"und"}


def test_quality_of_held_out_texts(spark, medium):
    got = quality.document_quality(spark, medium).join(spark.read.parquet(f"{medium}/labels.parquet"), "doc_id")
    right = F.avg((F.col("quality") == F.col("predicted")).cast("int"))
    assert got.filter("held_out").agg(right).first()[0] > 0.9


@pytest.mark.parametrize("operator", [
    exact_dedup.copy_groups, exact_dedup.without_copies, substring_dedup.without_repeats, simhash.near_copies,
    packing.pack, sharding.byte_shards, mixing.copies, mixing.mixed, line_dedup.without_repeated_lines])
def test_empty_table(docs, operator):
    assert operator(docs.filter("doc_id < 0")).count() == 0


def test_null_columns_and_repeated_rows(spark):
    rows = [(1, None, None, None, None, None, None)] * 2 + [(None, "a b", None, None, None, None, None)] * 2
    docs = spark.createDataFrame(rows, SCHEMA)
    for operator in (exact_dedup.copy_groups, substring_dedup.without_repeats, packing.pack, sharding.byte_shards,
                     simhash.near_copies, line_dedup.without_repeated_lines, mixing.copies):
        assert operator(docs).count() == 4, operator


def test_rows_without_unique_ids(spark):
    # Made-up texts: "a b c d e f" and "u v w x y z" stand three times each, under null and repeated ids.
    texts = [(None, "a b c d e f")] * 3 + [(7, "u v w x y z")] * 3 + [(None, "g h i j k l m"), (7, "n o p q r s t")]
    docs = spark.createDataFrame([(i, t, None, "s", None, None, None) for i, t in texts], SCHEMA)
    for operator in (exact_dedup.without_copies, simhash.without_near_copies):
        kept = operator(docs)
        assert kept.columns == docs.columns
        assert sorted(r.text for r in kept.collect()) == sorted({t for _, t in texts}), operator
    # A single source keeps its size, so each row is taken once.
    assert sorted(r.text for r in mixing.mixed(docs).collect()) == sorted(t for _, t in texts)


def test_long_words_with_swapped_parts(spark):
    # Encoded files look like this: words far longer than any other.
    a, b = "a" * 65536, "b" * 65536
    other = " ".join(f"w{k}" for k in range(12))
    texts = [a + b, b + a, f"{a + b} {other}", f"{b + a} {other}"]
    plain = Tokenizer.from_file(packing.default_tokenizer())
    encoder = tokens.BatchTokenizer(packing.default_tokenizer())
    for t in texts:
        got = encoder.ids([np.frombuffer(t.encode(), np.uint8)])[0]
        assert got.tolist() == plain.encode(t, add_special_tokens=False).ids
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.n_removed for r in substring_dedup.without_repeats(docs).collect()} == {0}
