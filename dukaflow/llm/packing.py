"""Packing documents into sequences of a fixed length: concatenate, then cut.

The first pass tokenizes each partition and notes where every document starts in
its partition's run of tokens.  A prefix sum over the partitions' totals turns
that into an offset in the one long run of all tokens.  The second pass cuts
the run every ``length`` tokens.  A document over a cut leaves a piece on either
side, also where the cut falls between two partitions, so only the very last
sequence needs padding, and no document is moved to another task.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dukaflow.llm.common import read_documents, stored
from dukaflow.llm.hashing import text_bytes
from dukaflow.llm.tokens import batch_tokenizer

LENGTH = 2048
END_ID = 1
ROWS_AT_ONCE = 1000


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def tokenized(docs: DataFrame, tokenizer: str, end_id: int = END_ID, id_col: str = "doc_id",
              text_col: str = "text") -> DataFrame:
    """Per document: id, ids (unsigned 32-bit little-endian, the end id last), tokens, part and place.

    ``part`` numbers the task that read the document, ``place`` counts the tokens
    before it in that task.  Both hold for one run only: store the result.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, place = batch_tokenizer(tokenizer), TaskContext.get().partitionId(), 0
        end = np.array([end_id], "<u4").tobytes()
        for whole in batches:
            for k in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(k, ROWS_AT_ONCE)
                ids = encoder.ids(list(text_bytes(batch["text"])))
                tokens = np.array([len(x) + 1 for x in ids], np.int64)
                places = place + np.cumsum(tokens) - tokens
                place += int(tokens.sum())
                yield pa.RecordBatch.from_arrays(
                    [batch["id"], pa.array([x.astype("<u4").tobytes() + end for x in ids], pa.binary()), pa.array(tokens),
                     pa.array(np.full(len(ids), part, np.int32)), pa.array(places)],
                    ["id", "ids", "tokens", "part", "place"])

    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(run, f"id {id_type}, ids binary, tokens long, part int, place long"))


def pack(docs: DataFrame, tokenizer: str | None = None, length: int = LENGTH, end_id: int = END_ID,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece of a document in a sequence of at most ``length`` tokens.

    Columns: ``id_col``, start (the document's tokens before the piece), length,
    ids (the piece's tokens, unsigned 32-bit little-endian), doc_tokens,
    sequence_id, offset (the piece's place in the sequence, without gaps from 0).
    Null and empty texts consist of the end id.  Repeated rows are packed each.
    """
    runs = stored(tokenized(docs, tokenizer or default_tokenizer(), end_id, id_col, text_col), "pack-tokens")
    # One row per partition of the input.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (runs.groupBy("part").agg(F.sum("tokens").alias("total"))
             .select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("before")))
    placed = runs.join(F.broadcast(parts), "part").withColumn("first", F.col("before") + F.col("place"))
    size = F.lit(length)
    cuts = F.sequence(F.floor(F.col("first") / size), F.floor((F.col("first") + F.col("tokens") - 1) / size))

    def piece(sequence):
        start = F.greatest(sequence * size - F.col("first"), F.lit(0))
        stop = F.least((sequence + 1) * size - F.col("first"), F.col("tokens"))
        return F.struct(start.alias("start"), (stop - start).alias("length"),
                        F.substring(F.col("ids"), (start * 4 + 1).cast("int"), ((stop - start) * 4).cast("int")).alias("ids"),
                        F.col("tokens").alias("doc_tokens"), sequence.alias("sequence_id"),
                        (start + F.col("first") - sequence * size).alias("offset"))

    return placed.select(F.col("id").alias(id_col), F.inline(F.transform(cuts, piece)))


def sequences(pieces: DataFrame, length: int = LENGTH, pad_id: int = 0) -> DataFrame:
    """The sequences themselves: sequence_id, ids (padded to ``length``) and tokens before padding."""
    joined = F.aggregate(F.array_sort(F.collect_list(F.struct("offset", "ids"))), F.lit(b""),
                         lambda all_ids, piece: F.concat(all_ids, piece["ids"]))
    return (pieces.groupBy("sequence_id").agg(joined.alias("ids"), F.sum("length").alias("tokens"))
            .withColumn("ids", F.rpad("ids", length * 4, F.lit(np.array([pad_id], "<u4").tobytes()))))


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, with a checksum of each piece's tokens."""
    return pack(read_documents(spark, tables_dir)).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
