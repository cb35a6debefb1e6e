"""Connected components of a large graph, for linking near-duplicates."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dukaflow.llm.common import stored


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each node that has a link: node, root.

    ``links`` has two columns of one type.  Every round points the neighbours of
    each node to the smallest of them, first those above the node and then those
    below, which halves the longest path about every round and keeps the number
    of links.  The rounds end when nothing changes.
    """
    a, b = links.columns
    edges = stored(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
                   .filter("node != root").distinct(), "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("least"))
        up = both.join(least, "node").filter("root > node").select(F.col("root").alias("node"), F.col("least").alias("root"))
        up = stored(up.distinct(), "links")
        least = up.groupBy("node").agg(F.min("root").alias("least"))
        down = up.join(least, "node").filter("root != least").select(F.col("root").alias("node"), F.col("least").alias("root"))
        edges = stored(down.unionByName(least.withColumnRenamed("least", "root")).distinct(), "links")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if now == before:
            return edges
        before = now


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links from every node to the smallest of its component, for a graph that fits into a task."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    one, two = ends[:len(a)], ends[len(a):]
    root = np.arange(len(nodes))
    while True:
        least = np.minimum(root[one], root[two])
        found = root.copy()
        np.minimum.at(found, root[one], least)
        np.minimum.at(found, root[two], least)
        found = found[found]
        if (found == root).all():
            break
        root = found
    linked = np.flatnonzero(root != np.arange(len(nodes)))
    return nodes[linked], nodes[root[linked]]
