"""Nearest vectors by inner product, found by counting collisions of projections.

Rows are dealt into blocks by ranges of vector length.  A range keeps one sorted array per projection.  For
a query, a window around its own projection opens in every array; vectors inside
collide with it there.  All windows widen step by step, as if the vectors were
hashed anew with wider buckets, until enough vectors collide in most arrays.
Those are verified with their exact inner products, and each query keeps the
best of all ranges and blocks.

Vectors are scaled by the longest of their range and given one more component
that makes them all equally long, so the largest inner product is the smallest
distance.  Among much longer vectors that component would outweigh all others and
hide who is near, so no vector of a range is over ``LENGTHEN`` times as long as
another.  Projections are the axes of random rotations, which tell vectors apart
better than independent directions do.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dukaflow.llm.common import stored

NEIGHBOURS = 20
BLOCK_ROWS = 8192
QUERY_ROWS = 512
LENGTHEN = 1.1
PROJECTIONS = 64
#: Share of the arrays in which a vector has to collide, and share of a block that is verified at least.
COLLISIONS = 0.87
VERIFIED = 0.06
FIRST_WIDTH = 1.0
WIDENING = 1.1


def _rotations(dimension: int) -> np.ndarray:
    """Columns to project on: whole random rotations, at least ``PROJECTIONS`` axes."""
    rng = np.random.default_rng(41)
    parts = [np.linalg.qr(rng.standard_normal((dimension, dimension)))[0] for _ in range(-(-PROJECTIONS // dimension))]
    return np.concatenate(parts, axis=1) * np.sqrt(dimension)


def _vectors(table: pa.Table) -> np.ndarray:
    values = [chunk.flatten().to_numpy() for chunk in table["vector"].chunks]
    return np.concatenate([np.zeros(0), *values]).astype(np.float64).reshape(table.num_rows, -1)


def _candidates(order: np.ndarray, sorted_to: np.ndarray, centres: np.ndarray, enough: int, most: int) -> list[np.ndarray]:
    """For each of ``centres``, the rows of a block that collide with it in at least ``enough`` arrays.

    Windows widen until ``most`` rows do.  ``order`` and ``sorted_to`` hold a row
    per projection: the block's rows in ascending order, and their projections.
    """
    projections, rows = order.shape

    def windows(some: np.ndarray, width: float) -> tuple[np.ndarray, np.ndarray]:
        low = [np.searchsorted(s, c - width) for s, c in zip(sorted_to, centres[some].T)]
        high = [np.searchsorted(s, c + width, "right") for s, c in zip(sorted_to, centres[some].T)]
        return np.array(low).T, np.array(high).T

    def times(parts: list[np.ndarray]) -> np.ndarray:
        return np.bincount(np.concatenate(parts), minlength=rows)

    found, still, width = [np.zeros(0, np.int64)] * len(centres), np.arange(len(centres)), FIRST_WIDTH
    low, high = windows(still, width)
    # The first windows hold most of their arrays, so what lies outside is counted.
    counts = [projections - times([o[:a] for o, a in zip(order, lows)] + [o[b:] for o, b in zip(order, highs)])
              for lows, highs in zip(low.tolist(), high.tolist())]
    while True:
        whole = (high - low).min(axis=1) == rows
        wait = []
        for k, query in enumerate(still.tolist()):
            found[query] = np.flatnonzero(counts[query] >= enough)
            if len(found[query]) < most and not whole[k]:
                wait.append(k)
        if not wait:
            return found
        still, low, high, width = still[wait], low[wait], high[wait], width * WIDENING
        wider_low, wider_high = windows(still, width)
        for query, *ends in zip(still.tolist(), wider_low.tolist(), low.tolist(), high.tolist(), wider_high.tolist()):
            counts[query] += times([o[a:b] for o, a, b in zip(order, *ends[:2])] + [o[a:b] for o, a, b in zip(order, *ends[2:])])
        low, high = wider_low, wider_high


def _search(block: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    """The ``k`` best rows of each range of a block for each query: query_id, vec_id, score."""
    ranges = block["range"].to_numpy()
    return pa.concat_tables([_search_range(block.filter(pa.array(ranges == one)), queries, k) for one in np.unique(ranges)]
                            or [_search_range(block, queries, k)])


def _search_range(block: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    """The ``k`` best rows for each query among vectors of similar length."""
    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])
    if not block.num_rows or not queries.num_rows:
        return schema.empty_table()
    vectors, ids, asked = _vectors(block), block["id"].to_numpy(), _vectors(queries)
    most = 3 * k + int(VERIFIED * len(ids))
    candidates = [np.arange(len(ids))] * len(asked) if most >= len(ids) else _colliding(vectors, asked, most)
    out = []
    for query, vector, found in zip(queries["id"].to_pylist(), asked, candidates):
        found = found[ids[found] != query]
        scores = (vectors[found] * vector).sum(1)
        best = np.lexsort((ids[found], -scores))[:k]
        out.append((np.full(len(best), query), ids[found][best], scores[best]))
    return pa.Table.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], schema=schema)


def _colliding(vectors: np.ndarray, asked: np.ndarray, most: int) -> list[np.ndarray]:
    """For each of ``asked``, at least ``most`` rows of ``vectors`` that collide with it."""
    lengths = np.sqrt((vectors ** 2).sum(1))
    longest = lengths.max()
    extra = np.sqrt(np.maximum(0, 1 - (lengths / longest) ** 2))
    axes = _rotations(vectors.shape[1] + 1)
    projected = (np.column_stack([vectors / longest, extra]) @ axes).T
    order = np.argsort(projected, axis=1)
    sorted_to = np.take_along_axis(projected, order, axis=1)
    centres = np.column_stack([asked / np.sqrt((asked ** 2).sum(1))[:, None], np.zeros(len(asked))]) @ axes
    return _candidates(order, sorted_to, centres, int(COLLISIONS * axes.shape[1]), most)


def _blocks(ranges: list[tuple[int, int]]) -> list[tuple[int, int, int]]:
    """(range, first block, number of blocks) for each (range, rows): small ranges share a block, large ones take several."""
    out, last, room = [], -1, 0
    for one, rows in sorted(ranges):
        if rows <= room:
            out.append((one, last, 1))
            room -= rows
        else:
            n = -(-rows // BLOCK_ROWS)
            out.append((one, last + 1, n))
            last, room = last + n, BLOCK_ROWS - rows if n == 1 else 0
    return out


def nearest(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS, id_col: str = "vec_id",
            vector_col: str = "embedding") -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for each row of ``queries``.

    Columns: query_id, rank (from 1), vec_id, score (double precision, of the
    given vectors).  Equal scores rank by smaller id.  A query's own id is no
    result.  Vectors that are null, zero, of another length than most, or that
    hold a null or non-finite component take no part.  Ids are integers.  The
    search is approximate; what it returns is scored exactly.
    """
    def usable(df: DataFrame) -> DataFrame:
        vector = F.col("vector")
        finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return (df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
                .filter(F.col("id").isNotNull() & finite & F.exists(vector, lambda x: x != 0)))

    base = usable(vectors)
    found = base.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    dimension = found["n"] if found else 0
    right = F.size("vector") == dimension
    base, asked = base.filter(right), usable(queries).filter(right)
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda n, x: n + x.cast("double") * x.cast("double")))
    # Half a step on, so that vectors of length 1 stay together whatever their rounding.
    base = base.withColumn("range", F.coalesce(F.floor(F.log(length) / math.log(LENGTHEN) + 0.5), F.lit(0)))
    places = _blocks([tuple(r) for r in base.groupBy("range").count().collect()])
    blocks, parts = max([first + n for _, first, n in places], default=1), -(-asked.count() // QUERY_ROWS) or 1
    placed = vectors.sparkSession.createDataFrame(places, "range long, first long, n long")
    base = base.join(F.broadcast(placed), "range")

    def dealt(df: DataFrame, own: str, place: Column, other: str, copies: int) -> DataFrame:
        return (df.withColumn(own, place)
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(copies - 1).cast("long")))))

    pairs = (dealt(base, "block", F.col("first") + F.pmod(F.xxhash64("id"), "n"), "part", parts).groupBy("block", "part")
             .cogroup(dealt(asked, "part", F.pmod(F.xxhash64("id"), F.lit(parts)), "block", blocks).groupBy("block", "part")))
    best = pairs.applyInArrow(lambda block, part: _search(block, part, k), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (stored(best, "neighbours").withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, among all."""
    vectors = spark.read.parquet(f"{tables_dir.rstrip('/')}/embeddings.parquet")
    return nearest(vectors, vectors.filter("vec_id % 20 = 0"))
