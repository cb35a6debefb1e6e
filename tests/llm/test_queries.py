"""The corpus queries over whole tables, with their final columns, and the pipeline made of them."""

from __future__ import annotations

import hashlib
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from dukaflow.llm import exact_dedup, line_dedup, mixing, neighbours, packing, resampling, sharding, simhash, substring_dedup, suffix_dedup
from dukaflow.llm.common import read_documents


@pytest.fixture(scope="module")
def texts(spark, small):
    return {r.doc_id: r.text or "" for r in read_documents(spark, small).collect()}


@pytest.mark.parametrize("query, columns", [
    (exact_dedup.document_copies, ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]),
    (sharding.document_shards, ["doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"]),
    (line_dedup.document_lines, ["doc_id"]),
    (simhash.document_near_copies, ["doc_id", "fingerprint", "component_id"]),
    (mixing.document_mix, ["doc_id", "size", "source_size", "target", "taken"]),
    (resampling.document_resampling, ["doc_id", "n_features", "weight", "score", "rank"]),
    (suffix_dedup.document_substrings, ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])])
def test_every_document_has_one_row(spark, small, texts, query, columns):
    got = query(spark, small)
    assert set(columns) <= set(got.columns)
    assert sorted(r.doc_id for r in got.collect()) == sorted(texts)


def test_passages_left_have_the_digest_of_their_words(spark, small, texts):
    first: dict[tuple, int] = {}
    words = {i: t.encode().split() for i, t in sorted(texts.items())}
    for i, w in words.items():
        for k in range(len(w) - 12):
            first.setdefault(tuple(w[k:k + 13]), i)
    for r in substring_dedup.document_passages(spark, small).collect():
        w = words[r.doc_id]
        gone = {j for k in range(len(w) - 12) if first[tuple(w[k:k + 13])] < r.doc_id for j in range(k, k + 13)}
        left = b" ".join(x for k, x in enumerate(w) if k not in gone)
        assert (r.n_words, r.n_removed, r.kept_sha256) == (len(w), len(gone), hashlib.sha256(left).hexdigest())


def test_pieces_have_the_checksum_of_their_tokens(spark, small, texts):
    plain = Tokenizer.from_file(packing.default_tokenizer())
    ids = {i: np.array(plain.encode(t, add_special_tokens=False).ids + [1], "<u4") for i, t in texts.items()}
    got = packing.document_pieces(spark, small).collect()
    assert all(r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start:r.start + r.length].tobytes()) for r in got)
    assert sum(r.length for r in got) == sum(map(len, ids.values()))


def test_neighbours_are_ranked_by_their_score(spark, small):
    got = neighbours.embedding_neighbours(spark, small).orderBy("query_id", "rank").collect()
    by_query: dict[int, list] = {}
    for r in got:
        by_query.setdefault(r.query_id, []).append(r)
    for query, rows in by_query.items():
        assert query % 20 == 0 and [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
        assert rows == sorted(rows, key=lambda r: (-r.score, r.vec_id)) and query not in {r.vec_id for r in rows}


def test_pipeline_packs_what_every_stage_kept(spark, small, texts):
    pieces = corpus_pipeline.run(spark, small).collect()
    left = {r.doc_id for r in pieces}
    clean = [" ".join(texts[i].split()) for i in left]
    assert left < set(texts) and len(set(clean)) == len(clean)
    sequences: dict[int, list] = {}
    for r in pieces:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for number, parts in sequences.items():
        ends = [0, *(a + b for a, b in sorted(parts))]
        assert [a for a, _ in sorted(parts)] == ends[:-1] and (ends[-1] == 2048 or number == max(sequences))
