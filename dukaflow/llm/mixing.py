"""Mixing sources to target weights with whole copies of documents.

A source that should give r times its own words takes floor(r) copies of each
of its documents, and one more of some of them.  Which ones is drawn by pivotal
rounding: two documents with fractional chances pass words of expected length
between them, in a random direction that keeps both expectations, until one of
them is certain to be in or out.  So the expected words of a source never
change, and at the end at most one document per source is left to a coin.

The draws run as a tree.  Groups of about ``FAN_IN`` documents settle among
themselves and hand one undecided document up; groups of ``FAN_IN`` of those do
the same, until one per source is left.  A source with a third of all documents
has that many more groups, not larger ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dukaflow.llm.common import ROW_KEY, keyed, read_documents, stored, unit_draw, word_count

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
FAN_BITS = 8
FAN_IN = 1 << FAN_BITS


def source_targets(sizes: DataFrame, weights: Sequence[int] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """Target words of each source; ``sizes`` has source and size.

    Sources in code point order, null last, weigh ``weights`` in turn and share
    the sum of all sizes.  No target exceeds ``most`` times its source; what is
    above goes to the others by weight.  That fixed point is found at once: with
    sources ordered by how soon they reach their limit, the first ones take
    their limit and the rest share what is left.
    Columns: source_no, source, source_size, documents, target.
    """
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents"))
    # One row per source from here on.
    no = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("source_no") % len(weights) + 1).cast("int"))
    soon = Window.orderBy(F.col("cap") / F.col("weight"), "source_no")
    upto, rest = soon.rowsBetween(Window.unboundedPreceding, -1), soon.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum("cap").over(upto), F.lit(0))
    share = left / F.sum("weight").over(rest)  # words per weight if all before are at their limit
    # Taking a source to its limit raises the others' share exactly as long as it belongs there.
    level = F.max("share").over(Window.partitionBy())
    return (by_source.withColumn("source_no", no.cast("int")).withColumn("weight", weight)
            .withColumn("cap", F.col("source_size") * most).withColumn("share", share)
            .withColumn("target", F.least(F.col("cap").cast("double"), level * F.col("weight")))
            .select("source_no", "source", "source_size", "documents", "target"))


def _settle(open_doc: Column, other: Column, seed: int) -> Column:
    """One exchange between two undecided documents: a struct (done array, open document or null).

    The words that can move each way are bounded by what one has and the other
    lacks.  Each direction is drawn with the odds of the opposite amount.
    """
    a, b = open_doc, other
    give = F.least(a["size"] * a["chance"], b["size"] * (1 - b["chance"]))
    take = F.least(a["size"] * (1 - a["chance"]), b["size"] * b["chance"])
    forth = unit_draw(F.lit(seed), a["draw"], b["draw"]) * (give + take) < take
    a_has, a_lacks = a["size"] * a["chance"], a["size"] * (1 - a["chance"])
    b_has, b_lacks = b["size"] * b["chance"], b["size"] * (1 - b["chance"])

    def doc(of: Column, chance: Column) -> Column:
        return F.struct(of["draw"].alias("draw"), of["id"].alias("id"), of["size"].alias("size"),
                        chance.cast("double").alias("chance"))

    def result(done: Column, still: Column) -> Column:
        return F.struct(done.alias("done"), still.alias("still"))

    return (F.when(forth & (a_has <= b_lacks), result(doc(a, F.lit(0)), doc(b, b["chance"] + a_has / b["size"])))
            .when(forth, result(doc(b, F.lit(1)), doc(a, a["chance"] - b_lacks / a["size"])))
            .when(a_lacks <= b_has, result(doc(a, F.lit(1)), doc(b, b["chance"] - a_lacks / b["size"])))
            .otherwise(result(doc(b, F.lit(0)), doc(a, a["chance"] + b_has / a["size"]))))


def _settle_groups(undecided: DataFrame, seed: int) -> DataFrame:
    """Per (source_no, node): done, an array of settled documents, and the one still open."""
    item = F.struct("draw", "id", "size", "chance")
    grouped = undecided.groupBy("source_no", "node").agg(F.array_sort(F.collect_list(item)).alias("docs"))

    def step(state: Column, doc: Column) -> Column:
        # transform over one element names the exchange, so that it is evaluated once.
        met = F.transform(F.array(_settle(state["still"], doc, seed)),
                          lambda x: F.struct(F.array_append(state["done"], x["done"]).alias("done"),
                                             x["still"].alias("still")))
        return met[0]

    start = F.struct(F.slice("docs", 1, 0).alias("done"), F.col("docs")[0].alias("still"))
    rest = F.slice("docs", F.lit(2), F.greatest(F.size("docs") - 1, F.lit(0)))
    return (grouped.withColumn("s", F.aggregate(rest, start, step))
            .select("source_no", "node", "s.done", "s.still"))


def copies(docs: DataFrame, weights: Sequence[int] = WEIGHTS, most: int = MOST_COPIES, seed: int = 17,
           id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
           key_col: str | None = None) -> DataFrame:
    """How often the mix takes each document.

    Columns: ``id_col``, size (words), source_size, target (words its source
    should give), copies (0 to ``most``).  Reruns agree: draws depend on the
    seed, the ids and the sizes.  Documents without words are never taken; null
    sources form one source, the last.  Ids identify documents; repeated ids are
    drawn one by one, and ``key_col``, a unique number that comes along, tells
    them apart.
    """
    key = F.col(key_col) if key_col else F.lit(None).cast("long")
    # Without an id the text decides, so that such documents spread over the groups too.
    unnamed = F.when(F.col(id_col).isNull(), F.xxhash64(F.col(text_col)))
    sizes = stored(docs.select(F.struct(F.col(id_col).alias("doc"), unnamed.alias("text"), key.alias("key")).alias("id"),
                               F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size")), "mix-sizes")
    sources = stored(source_targets(sizes, weights, most).withColumn(
        "ratio", F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(float(most))))
        .otherwise(0.0)), "mix-sources")
    # The join with a row per source is left to the planner, which splits a frequent source if it shuffles.
    placed = (sizes.join(sources.withColumnRenamed("source", "_source"),
                         sizes["source"].eqNullSafe(F.col("_source"))).drop("_source"))
    chance = F.col("ratio") - F.floor("ratio")
    level = (placed.filter((F.col("size") > 0) & (chance > 0))
             .select("source_no", "id", "size", chance.alias("chance"),
                     unit_draw(F.lit(seed), "id.doc", "id.text", "size").alias("draw"),
                     F.floor(unit_draw(F.lit(seed + 1), "id.doc", "id.text", "size") * F.ceil(F.col("documents") / FAN_IN)).alias("node")))
    most_docs = sources.agg(F.max("documents")).first()[0] or 0
    settled = []
    groups = -(-most_docs // FAN_IN)
    while True:
        done = stored(_settle_groups(level, seed), "mix-level")
        settled.append(done.select("source_no", F.inline("done")))
        level = (done.select("source_no", F.shiftright("node", FAN_BITS).alias("node"), "still.*"))
        if groups <= 1:
            break
        groups = -(-groups // FAN_IN)
    last = level.withColumn("chance", (unit_draw(F.lit(seed + 2), "draw") < F.col("chance")).cast("double"))
    extra = last.select("source_no", "draw", "id", "size", "chance")
    for part in settled:
        extra = extra.unionByName(part)
    whole = placed.filter((F.col("size") == 0) | (chance == 0)).select("source_no", "id", "size", F.lit(0.0).alias("chance"))
    drawn = whole.unionByName(extra.select("source_no", "id", "size", "chance"))
    taken = F.when(F.col("size") > 0, F.floor("ratio") + F.round("chance")).otherwise(0).cast("int")
    return (drawn.join(sources.select("source_no", "source_size", "target", "ratio"), "source_no")
            .select(F.col("id.doc").alias(id_col), "size", "source_size", "target", taken.alias("copies"),
                    *([F.col("id.key").alias(key_col)] if key_col else [])))


def mixed(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The mix itself: each document as often as it is taken, with all its columns.  Ids may be null or repeated."""
    rows = keyed(docs, "mix-rows")
    taken = (copies(rows, id_col=id_col, key_col=ROW_KEY, **options).filter("copies > 0")
             .select(ROW_KEY, F.array_repeat(F.lit(0), F.col("copies")).alias("_taken")))
    return rows.join(taken, ROW_KEY).select(*docs.columns, F.explode("_taken").alias("_copy")).drop("_copy")


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words that a mix of all sources takes from each document."""
    return copies(read_documents(spark, tables_dir)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
