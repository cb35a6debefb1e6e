"""Language identification with a string kernel.

Two texts are as similar as the byte n-grams that both have: the kernel counts
n-grams of several lengths (the blended spectrum), each once however often it
occurs, and is normalised by both texts' own counts.  A sample of labelled texts
is expressed by its kernel values against a few landmark texts (the Nyström
method), and ridge regression separates each language from the rest.

Presence vectors are hashed to ``2**BITS`` places.  A kernel value is then an
inner product, so a batch of texts is scored by multiplying its presence matrix
with one matrix in which landmarks and regression weights are already combined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dukaflow.llm.common import read_documents, unit_draw
from dukaflow.llm.hashing import ngram_buckets, pieces, text_bytes

BITS = 15
SIZES = range(1, 5)
#: Labelled texts to learn from, for each language, and how many of all are landmarks.
SAMPLE_PER_LANGUAGE = 400
LANDMARKS = 256
RIDGE = 0.1
ROWS_AT_ONCE = 64
UNKNOWN = "und"


def _presence(texts: list[np.ndarray]) -> np.ndarray:
    """A row per text: 1 at the places of its n-grams."""
    found = np.zeros((len(texts), 1 << BITS), np.uint8)
    for row, text in zip(found, texts):
        for start, end in pieces(text):
            for buckets in ngram_buckets(text, start, end, SIZES, BITS):
                row[buckets] = 1
    return found


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bits = [np.packbits(_presence([t])).tobytes() for t in text_bytes(batch["text"])]
        yield pa.RecordBatch.from_arrays([batch["lang"], pa.array(bits, pa.binary())], ["lang", "bits"])


def _learn(found: np.ndarray, langs: np.ndarray, names: list[str], landmarks: int) -> np.ndarray:
    """Weights by place and language, so that presence @ weights / sqrt(n-grams) are the regressions' outputs."""
    x = found.astype(np.float32)
    x /= np.sqrt(np.maximum(x.sum(1, keepdims=True), 1))
    marks = x[np.random.default_rng(5).permutation(len(x))[:landmarks]]
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    root = vectors / np.sqrt(np.maximum(values, 1e-6))  # landmarks to orthonormal features
    features = (x @ marks.T).astype(np.float64) @ root
    wanted = (langs[:, None] == np.array(names)[None, :]).astype(np.float64)
    weights = np.linalg.solve(features.T @ features + RIDGE * np.eye(root.shape[1]), features.T @ wanted)
    return (marks.T @ (root @ weights)).astype(np.float32)


def train(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE, landmarks: int = LANDMARKS,
          id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> tuple[list[str], np.ndarray]:
    """Languages and weights learned from about ``per_language`` documents of each language.

    Rows without a language or a letter are not used.  The sample is drawn by id.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.lower(text_col).alias("text"), F.col(lang_col).alias("lang"))
    rows = rows.filter(F.col("lang").isNotNull())
    counts = rows.groupBy("lang").count()  # one row per language
    sample = (rows.join(F.broadcast(counts), "lang").filter(unit_draw(F.lit(7), "id") * F.col("count") < per_language)
              .filter(_has_letter("text")).select("text", "lang"))
    table = sample.mapInArrow(_packed, "lang string, bits binary").toPandas().sort_values(["lang", "bits"])
    names = sorted(set(table["lang"]))
    if not names:
        return [], np.zeros((1 << BITS, 0), np.float32)
    found = np.unpackbits(np.frombuffer(b"".join(table["bits"]), np.uint8)).reshape(len(table), -1)
    return names, _learn(found, table["lang"].to_numpy(), names, landmarks)


def _has_letter(text: str) -> Column:
    return F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))


def predict(docs: DataFrame, model: tuple[list[str], np.ndarray], id_col: str = "doc_id",
            text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col``, lang_pred and score from 0 to 1.

    The score is the winning regression's output, which was fitted to 1 for its
    language and 0 for others.  Texts that are null or have no letter are
    ``und`` with score 0, as is everything if the model has no language; of
    equal outputs the first language by name wins.  Only id and text are read.
    """
    names, weights = model
    id_type = docs.schema[id_col].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, sure = [], []
            texts = list(text_bytes(batch["text"]))
            for k in range(0, len(texts), ROWS_AT_ONCE):
                found = _presence(texts[k:k + ROWS_AT_ONCE]).astype(np.float32)
                out = found @ weights / np.sqrt(np.maximum(found.sum(1, keepdims=True), 1))
                best += out.argmax(1).tolist()
                sure += np.clip(out.max(1), 0, 1).tolist()
            known = batch["letter"].to_pylist()
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array([names[b] if ok else UNKNOWN for b, ok in zip(best, known)], pa.string()),
                 pa.array([s if ok else 0.0 for s, ok in zip(sure, known)], pa.float64())],
                ["id", "lang_pred", "score"])

    rows = docs.select(F.col(id_col).alias("id"), F.lower(text_col).alias("text")).withColumn("letter", _has_letter("text"))
    if not names:
        return rows.select(F.col("id").alias(id_col), F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    return (rows.mapInArrow(score, f"id {id_type}, lang_pred string, score double").withColumnRenamed("id", id_col))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of them; ``held_out`` marks the others."""
    docs = read_documents(spark, tables_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    return (predict(docs, train(docs.filter(~held_out)))
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score"))
