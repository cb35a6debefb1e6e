"""Table store commits, table creation and catalog registration."""

from __future__ import annotations

import tempfile
from dukaflow.sinks.store import TableStore


def test_store_replace_append_and_replay(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-"))
    store.replace({"t": spark.createDataFrame([(1,), (2,)], "x int")})
    assert store.append({"t": spark.createDataFrame([(3,)], "x int")}, 0, "a") is not None
    assert store.append({"t": spark.createDataFrame([(3,)], "x int")}, 0, "a") is None
    assert sorted(r.x for r in store.read("t").collect()) == [1, 2, 3]
    fresh = TableStore(spark, store.root)
    assert sorted(r.x for r in fresh.read("t").collect()) == [1, 2, 3]
    store.replace({"t": spark.createDataFrame([(9,)], "x int")})
    assert [r.x for r in store.read("t").collect()] == [9]
    assert store.read("missing", "x int").count() == 0


def test_multi_table_commit_is_seen_together(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="snap-"))
    store.replace({"a": spark.createDataFrame([(1,)], "x int"), "b": spark.createDataFrame([(1,)], "x int")})
    first = {n: store.paths(n) for n in ("a", "b")}
    store.replace({"a": spark.createDataFrame([(2,)], "x int"), "b": spark.createDataFrame([(2,)], "x int")})
    second = {n: store.paths(n) for n in ("a", "b")}
    assert first["a"][0].split("/")[-1] == first["b"][0].split("/")[-1]
    assert second["a"][0].split("/")[-1] == second["b"][0].split("/")[-1] != first["a"][0].split("/")[-1]
