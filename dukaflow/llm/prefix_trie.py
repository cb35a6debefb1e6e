"""The prefix tree of conversations: which beginnings they share, and what caching those would save.

Conversations are sorted by their turns and dealt out in ranges, so that all
conversations with a common beginning lie next to each other.  Every range is a
shard that packs its part of the tree into a double array: a node is a slot, BASE
says where its children begin, and CHECK names each slot's parent.  A child is
found by one addition and one comparison.

Only nodes on the way to a neighbouring shard's conversations can stand in several
shards.  Each of their figures is counted by one shard or divided among them, so that
those few nodes' figures just need to be added up afterwards.
A conversation that very many others repeat is spread over several shards this way.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dukaflow.llm import buckets
from dukaflow.llm.common import stored

# Up to so many shared nodes are sent to every task.
MOST_SENT = 1 << 20
# Free slots that are tried at once for the children of a node.
TRIED = 256
_MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)

NODE = ("depth int, one long, two long, parent_one long, parent_two long, conv_id long, parent_conv_id long, n_convs long, "
        "n_children long, n_leaves long, saved long, ends string, shared boolean, parent_shared boolean, part int")


class DoubleArray:
    """A tree of numbered edges in two arrays, filled level by level; the root is slot 0."""

    def __init__(self, labels: int):
        self.labels = labels
        self.base = np.zeros(labels + 1, np.int64)
        self.check = np.full(labels + 1, -1, np.int64)
        self.check[0] = 0
        self._free = 1  # no slot below is free

    def _reserve(self, size: int) -> None:
        if size > len(self.check):
            more = max(size, 2 * len(self.check)) - len(self.check)
            self.base = np.r_[self.base, np.zeros(more, np.int64)]
            self.check = np.r_[self.check, np.full(more, -1, np.int64)]

    def _free_slots(self, count: int, start: int) -> np.ndarray:
        """The first ``count`` free slots from ``start`` on."""
        width = 2 * count
        while True:
            self._reserve(start + width)
            found = np.flatnonzero(self.check[start:start + width] < 0)
            if len(found) >= count:
                return found[:count] + start
            width *= 2

    def add(self, parents: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Slots for distinct edges, given in order of parent and label; a parent gets all its children at once."""
        first = np.flatnonzero(np.r_[True, parents[1:] != parents[:-1]])
        counts = np.diff(np.r_[first, len(parents)])
        for k, n in zip(first[counts > 1].tolist(), counts[counts > 1].tolist()):
            steps = labels[k:k + n] - labels[k]
            start = self._free
            while True:
                tried = self._free_slots(TRIED, start)
                self._reserve(int(tried[-1] + steps[-1]) + 1)
                fits = (self.check[tried[:, None] + steps[None, :min(n, TRIED)]] < 0).all(1)
                fits = [t for t in tried[fits].tolist() if n <= TRIED or (self.check[t + steps] < 0).all()][:1]
                if fits:
                    break
                start = int(tried[-1]) + 1
            self.base[parents[k]] = fits[0] - labels[k]
            self.check[fits[0] + steps] = parents[k]
        single = first[counts == 1]
        if len(single):
            slots = self._free_slots(len(single), self._free)
            self.base[parents[single]] = slots - labels[single]
            self.check[slots] = parents[single]
            self._free = int(slots[-1]) + 1
        return self.base[parents] + labels

    def child(self, slot: int, label: int) -> int:
        """The slot that ``label`` leads to, or -1."""
        at = int(self.base[slot]) + label
        return at if label >= 0 and 0 < at < len(self.check) and self.check[at] == slot else -1


def _digests(one: np.ndarray, two: np.ndarray, turn_one: np.ndarray, turn_two: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A beginning's digest from that of its parent and from its last turn's."""
    one = (one ^ turn_one) * _MIX[0] + turn_two
    two = (two + turn_two) * _MIX[1] ^ turn_one
    return (one ^ one >> np.uint64(31)) * _MIX[1], (two ^ two >> np.uint64(29)) * _MIX[0]


def _shard(table: pa.Table) -> pa.Table:
    """The nodes of one shard.  Rows without a size list are a neighbour's conversation."""
    part = table["part"][0].as_py()
    table = table.combine_chunks()
    inside = np.flatnonzero(~np.asarray(table["edge"].to_numpy(), bool))
    paths = table["path"].combine_chunks()
    flat = np.asarray(paths.values).view(np.uint64).reshape(-1, 2)
    cuts = paths.offsets.to_numpy().astype(np.int64) // 2
    # Dense numbers for the shard's distinct turns.
    order, first = buckets.runs(flat[:, 0], flat[:, 1])
    label = np.empty(len(flat), np.int64)
    label[order] = np.repeat(np.arange(len(first)), np.diff(np.r_[first, len(flat)]))
    starts, lengths = cuts[:-1][inside], np.diff(cuts)[inside]
    convs = table["conv_id"].to_numpy()[inside]
    sizes = np.zeros(len(flat), np.int64)
    own = np.repeat(starts, lengths) + np.arange(int(lengths.sum())) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    listed = table["sizes"].combine_chunks()
    sizes[own] = np.asarray(listed.values)

    tree, at = DoubleArray(len(first)), np.zeros(len(convs), np.int64)
    levels = [(np.zeros(1, np.int64), np.zeros(1, np.int64), np.zeros(1, np.uint64), np.zeros(1, np.uint64))]
    going, depth = np.arange(len(convs)), 0
    while len(going := going[lengths[going] > depth]):
        turn = starts[going] + depth
        edges = np.lexsort((label[turn], at[going]))
        new = np.r_[True, (np.diff(at[going][edges]) != 0) | (np.diff(label[turn][edges]) != 0)]
        example = turn[edges][new]
        parents = at[going][edges][new]
        slots = tree.add(parents, label[example])
        above = levels[-1]
        up = np.argsort(above[0])
        up = up[np.searchsorted(above[0], parents, sorter=up)]
        one, two = _digests(above[2][up], above[3][up], flat[example, 0], flat[example, 1])
        levels.append((slots, sizes[example], one, two))
        at[going] = tree.base[at[going]] + label[turn]
        depth += 1

    # Figures by slot, from the deepest level up.
    count = len(tree.check)
    members, least = np.zeros(count, np.int64), np.full(count, np.iinfo(np.int64).max)
    np.add.at(members, at, 1)
    np.minimum.at(least, at, convs)
    # A node's text and place below its parent count in the first shard that has it, whether it is a leaf in the last one,
    # where what goes on from it stands.
    first_here, last_here, shared = np.ones(count, bool), np.ones(count, bool), np.zeros(count, bool)
    for k in np.flatnonzero(np.asarray(table["edge"].to_numpy(), bool)).tolist():
        slot, here = 0, first_here if table["before"][k].as_py() else last_here
        here[0], shared[0] = False, True
        for x in label[cuts[k]:cuts[k + 1]].tolist():
            slot = tree.child(slot, x)
            if slot < 0:
                break
            here[slot], shared[slot] = False, True
    inner = np.zeros(count, bool)
    children, leaves, saved = np.zeros(count, np.int64), np.zeros(count, np.int64), np.zeros(count, np.int64)
    for slots, last, _, _ in reversed(levels):
        parents = tree.check[slots]
        leaves[slots] += last_here[slots] & ~inner[slots]
        saved[slots] += members[slots] * last - last * first_here[slots]
        if slots[0]:
            np.add.at(members, parents, members[slots])
            np.minimum.at(least, parents, least[slots])
            np.add.at(children, parents, first_here[slots])
            np.add.at(leaves, parents, leaves[slots])
            np.add.at(saved, parents, saved[slots])
            inner[parents] = True
    order = np.lexsort((convs, at))
    ends, begins = {}, np.flatnonzero(np.r_[True, np.diff(at[order]) != 0]) if len(order) else np.zeros(0, np.int64)
    names = convs[order].astype(str).tolist()
    for a, b in zip(begins.tolist(), [*begins[1:].tolist(), len(order)]):
        slot = int(at[order[a]])
        text = ",".join(names[a:b])
        ends[slot] = text if shared[slot] else hashlib.sha256(text.encode()).hexdigest()

    slots = np.concatenate([level[0] for level in levels])
    depths = np.repeat(np.arange(len(levels), dtype=np.int32), [len(level[0]) for level in levels])
    digest = np.zeros((count, 2), np.int64)
    digest[slots] = np.stack([np.concatenate([level[i] for level in levels]).view(np.int64) for i in (2, 3)], 1)
    parents = tree.check[slots]
    none = hashlib.sha256(b"").hexdigest()
    return pa.Table.from_arrays(
        [pa.array(depths), pa.array(digest[slots, 0]), pa.array(digest[slots, 1]), pa.array(digest[parents, 0]),
         pa.array(digest[parents, 1]), pa.array(least[slots]), pa.array(least[parents], mask=depths == 0),
         pa.array(members[slots]), pa.array(children[slots]), pa.array(leaves[slots]), pa.array(saved[slots]),
         pa.array([ends.get(s, "" if t else none) for s, t in zip(slots.tolist(), shared[slots].tolist())]),
         pa.array(shared[slots]), pa.array(shared[parents] & (depths > 0)), pa.array(np.full(len(slots), part, np.int32))],
        [c.split()[0] for c in NODE.split(", ")])


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per shared node from its rows of all shards, which come together and in order."""
    rows = (row for batch in batches for row in batch.to_pylist())
    schema = None
    for _, same in groupby(rows, key=lambda r: (r["depth"], r["one"], r["two"])):
        total, digest, begun = None, hashlib.sha256(), False
        for row in same:
            if row["ends"]:
                digest.update((("," if begun else "") + row["ends"]).encode())
                begun = True
            if total is None:
                total = row
                continue
            total["conv_id"] = min(total["conv_id"], row["conv_id"])
            for c in ("n_convs", "n_children", "n_leaves", "saved"):
                total[c] += row[c]
        total["ends"] = digest.hexdigest()
        batch = pa.RecordBatch.from_pylist([total], schema=schema or _arrow_schema())
        schema = batch.schema
        yield batch


def _arrow_schema() -> pa.Schema:
    kinds = {"int": pa.int32(), "long": pa.int64(), "string": pa.string(), "boolean": pa.bool_()}
    return pa.schema([(c.split()[0], kinds[c.split()[1]]) for c in NODE.split(", ")])


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """conv_id, path (two digests per turn) and sizes (characters per turn) of every conversation."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    turn = F.struct(F.col("turn"), F.xxhash64(role, text).alias("one"), F.xxhash64(F.lit(1), role, text).alias("two"),
                    F.char_length(text).alias("size"))
    rows = turns.filter("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("t"))
    if conversations is not None:
        none = F.lit(None).cast(rows.schema["t"].dataType)
        rows = rows.unionByName(conversations.filter("conv_id is not null")
                                .select(F.col("conv_id").cast("long").alias("conv_id"), none.alias("t")))
    listed = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("t"))
    return listed.select("conv_id", F.flatten(F.transform("t", lambda t: F.array(t["one"], t["two"]))).alias("path"),
                         F.transform("t", lambda t: t["size"]).alias("sizes"))


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations, the empty one included.

    ``turns`` has conv_id, turn, role and text; two conversations begin alike if
    their first turns agree in role and text.  ``conversations`` may name (by
    conv_id) ones that have no turns.  Columns: conv_id (the smallest of the
    node's members, which are all conversations that begin so), depth (turns),
    parent_conv_id, n_convs (members), n_children, n_leaves (childless nodes in its
    subtree, itself included), saved_tokens (characters that need not be read again
    if each node's last turn in the subtree is read once instead of by every
    member) and ends_sha256 (of the ids that end here, ascending, joined by commas).

    Turns are ordered by ``turn``, null first; equal numbers in an arbitrary but
    fixed order; repeated rows are turns of their own.  Null roles and texts are
    empty, rows without conv_id are left out, other columns are not read.  Without
    any conversation there is no node.  A task holds a conversation's digests, 20
    bytes a turn, but never its texts.
    """
    order = ["path", "conv_id"]
    rows = stored(_paths(turns, conversations).repartitionByRange(*order).sortWithinPartitions(*order)
                  .withColumn("part", F.spark_partition_id()), "trie-order")
    # One row per shard: the last conversation before it and the first after it.
    along = Window.orderBy("part")
    ranges = rows.groupBy("part").agg(F.min("path").alias("low"), F.max("path").alias("high"))
    beside = ranges.select("part", F.lag("high").over(along).alias("low"), F.lead("low").over(along).alias("high"))
    edges = beside.select("part", F.inline(F.array(F.struct(F.lit(True).alias("before"), F.col("low").alias("path")),
                                                   F.struct(F.lit(False).alias("before"), F.col("high").alias("path")))))
    edges = edges.filter("path is not null").select(
        "part", F.lit(True).alias("edge"), "before", F.lit(0).cast("long").alias("conv_id"), "path",
        F.array().cast("array<int>").alias("sizes"))
    both = rows.select("part", F.lit(False).alias("edge"), F.lit(False).alias("before"), "conv_id", "path", "sizes").unionByName(edges)
    nodes = stored(both.groupBy("part").applyInArrow(_shard, NODE), "trie-nodes")

    key = ["depth", "one", "two"]
    shared = stored(nodes.filter("shared").repartition(*key).sortWithinPartitions(*key, "part").mapInArrow(_merged, NODE),
                    "trie-shared")
    above = shared.select((F.col("depth") + 1).alias("depth"), F.col("one").alias("parent_one"), F.col("two").alias("parent_two"),
                          F.col("conv_id").alias("found"))
    # Shared nodes lie on one path per shard; very many children may ask for the same one.
    if shared.count() <= MOST_SENT:
        above = F.broadcast(above)
    every = nodes.filter("not shared").unionByName(shared)
    asking = (every.filter("parent_shared").join(above, ["depth", "parent_one", "parent_two"], "left")
              .withColumn("parent_conv_id", F.col("found")).select(*every.columns))
    return every.filter("not parent_shared").unionByName(asking).select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves",
        F.col("saved").alias("saved_tokens"), F.col("ends").alias("ends_sha256"))
