"""Quality classifier: learned vectors of words and character n-grams, averaged per document.

Every word, pair of neighbouring words and byte n-gram of a text has a vector,
found by hashing.  Pairs are hashed by what differs between the two words, so
that all immediate repetitions share a vector, whatever the word.  The
mean of a text's vectors goes through a linear layer and softmax.  Vectors and
layer are learned together by stochastic gradient descent on a bounded sample of
labelled texts.  Since mean and layer are both linear, a trained model needs
only one number per bucket to score a text: its vector times the layer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dukaflow.llm.common import read_documents, unit_draw
from dukaflow.llm.hashing import ngram_buckets, pieces, text_bytes, word_hashes

BITS = 16
SIZES = range(3, 5)
VECTOR = 8
#: Most labelled texts to learn from, the passes over them and the first step's size.
SAMPLE = 4000
EPOCHS = 8
RATE = 20.0
THRESHOLD = 0.3


def _features(text: np.ndarray) -> Iterator[np.ndarray]:
    """Buckets of all words, word pairs and n-grams, repeats included."""
    for start, end in pieces(text):
        words = word_hashes(text[start:end])
        yield (words >> np.uint64(64 - BITS)).astype(np.intp)
        yield ((words[1:] ^ words[:-1]) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - BITS)).astype(np.intp)
        yield from ngram_buckets(text, start, end, SIZES, BITS)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct buckets of each text with their shares of all its features."""
    for batch in batches:
        buckets, shares = [], []
        for text in text_bytes(batch["text"]):
            counts = sum((np.bincount(f, minlength=1 << BITS) for f in _features(text)), np.zeros(1 << BITS, np.int64))
            used = np.flatnonzero(counts)
            buckets.append(used.astype(np.uint32).tobytes())
            shares.append((counts[used] / max(1, counts.sum())).astype(np.float32).tobytes())
        yield pa.RecordBatch.from_arrays([batch["id"].cast(pa.string()), batch["label"], pa.array(buckets, pa.binary()),
                                          pa.array(shares, pa.binary())], ["id", "label", "buckets", "shares"])


def _descend(docs: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, epochs: int) -> np.ndarray:
    """Learns vectors and output layer; returns each bucket's log-odds contribution, and last the constant."""
    rng = np.random.default_rng(3)
    vectors = rng.uniform(-1 / VECTOR, 1 / VECTOR, (1 << BITS, VECTOR))
    layer = np.zeros((VECTOR, 2))
    bias = np.zeros(2)
    steps, step = epochs * len(docs), 0
    for _ in range(epochs):
        for k in rng.permutation(len(docs)):
            buckets, shares = docs[k]
            rate = RATE * (1 - step / steps)
            step += 1
            mean = shares @ vectors[buckets]
            z = mean @ layer + bias
            p = np.exp(z - z.max())
            p /= p.sum()
            p[labels[k]] -= 1
            back = layer @ p
            # The layer sees small means, so its steps are shorter than those of the sparse vectors.
            layer -= 0.02 * rate * np.outer(mean, p)
            bias -= 0.001 * rate * p
            vectors[buckets] -= rate * shares[:, None] * back
    return np.append(vectors @ (layer[:, 1] - layer[:, 0]), bias[1] - bias[0])


def train(labelled: DataFrame, docs: DataFrame, sample: int = SAMPLE, epochs: int = EPOCHS, id_col: str = "doc_id",
          text_col: str = "text", label_col: str = "quality") -> np.ndarray:
    """A model learned from at most about ``sample`` documents that have a 0 or 1 in ``labelled``.

    The sample is drawn by id.  Without labels every text gets even odds.
    """
    rows = labelled.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).filter("label in (0, 1)")
    drawn = rows.filter(unit_draw(F.lit(11), "id") * max(rows.count(), 1) < sample)
    # The drawn labels are bounded by ``sample``, so the texts need no shuffle.
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(drawn), "id")
    table = (texts.mapInArrow(_counted, "id string, label int, buckets binary, shares binary").toPandas()
             .sort_values(["id", "label"]))
    if table.empty:
        return np.zeros((1 << BITS) + 1)
    found = [(np.frombuffer(b, np.uint32), np.frombuffer(s, np.float32)) for b, s in zip(table["buckets"], table["shares"])]
    return _descend(found, table["label"].to_numpy(), epochs)


def score(text: Column, model: np.ndarray) -> Column:
    """The probability that a text's label is 1; null and empty texts get the model's constant odds."""
    odds = model[:-1].astype(np.float32)
    constant = float(model[-1])

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        out = []
        for t in text_bytes(texts):
            total, n = 0.0, 0
            for buckets in _features(t):
                total += float(odds[buckets].sum())
                n += len(buckets)
            out.append(1 / (1 + np.exp(-np.clip(total / max(n, 1) + constant, -50, 50))))
        return pa.array(out, pa.float64())

    return scored(text)


def accepted(docs: DataFrame, model: np.ndarray, threshold: float = THRESHOLD, text_col: str = "text") -> DataFrame:
    """The documents whose score reaches ``threshold``, with all their columns."""
    return docs.filter(score(F.col(text_col), model) >= threshold)


def labels_to_learn_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality labels of four fifths of the documents; the others are held out."""
    labels = spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet")
    return labels.filter(~_held_out())


def _held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; ``predicted`` is 1 from ``THRESHOLD`` up."""
    docs = read_documents(spark, tables_dir)
    model = train(labels_to_learn_from(spark, tables_dir), docs)
    return (docs.select("doc_id", _held_out().alias("held_out"), score(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))
