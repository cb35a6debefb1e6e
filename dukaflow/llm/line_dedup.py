"""Removal of runs of lines that an earlier document already has.

A run is ``run`` consecutive lines, or fewer if they have ``words`` words together:
short lines repeat by chance, long ones do not.

Lines are compared by hash.  Of every run the line with the smallest hash is a
fingerprint (winnowing), so two documents that share a run are certain to share a
fingerprint at the same place of it, while of short lines only about 2 / (run + 1)
have to be shuffled to find it.

Fingerprints that occur once end there.  Around each of the others the match is
extended both ways: every run whose fingerprint it is gets a digest of all its
lines.  Equal digests are equal runs; the first in (id, position) order stays
and the lines of all later ones go.  Overlapping runs join up to the longest
repeated passage.  A frequent run is compared with its first occurrence only,
never with all others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dukaflow.llm.common import SPACE, read_documents, stored

RUN = 3
WORDS = 20
# Han, kana, Thai, Lao, Burmese and Khmer have no blanks between words: two characters count as one.
# Of anything else without blanks, such as an encoded file, every 16 characters do.
_UNSPACED = r"\x{E00}-\x{EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3040}-\x{30FF}\x{3400}-\x{9FFF}\x{20000}-\x{3FFFF}"
_WORD = f"(?:[{_UNSPACED}]{{1,2}}+|[^{SPACE}{_UNSPACED}]{{1,16}}+)"


def _words(line: Column, most: int) -> Column:
    """Number of words, at most ``most``; what follows them is not read."""
    return (F.when(line.rlike(f"^(?:[{SPACE}]*+{_WORD}){{{most}}}"), most)
            .otherwise(F.regexp_count(line, F.lit(_WORD))))


def _smallest(lines: Column, span: Column) -> Column:
    """(hash, position) of the smallest hash of a run; of equal ones the first."""
    return F.array_min(F.transform(F.slice(lines, span["start"] + 1, span["length"]),
                                   lambda x, i: F.struct(x["hash"].alias("hash"), (span["start"] + i).alias("at"))))


def _spans(lines: Column, run: int, words: int) -> Column:
    """(start, length) of every run, without those that two shorter runs cover."""
    def enough(start: Column, length: int) -> Column:
        return sum((F.get(lines, start + i)["words"] for i in range(length)), F.lit(0)) >= words

    def of(length: int) -> Column:
        def counts(start: Column) -> Column:
            inside = start + length <= F.size(lines)
            if length < run:
                inside = inside & enough(start, length)
            return inside & ~(enough(start, length - 1) & enough(start + 1, length - 1)) if length > 1 else inside

        return F.transform(F.filter(F.sequence(F.lit(0), F.size(lines)), counts),
                           lambda start: F.struct(start.alias("start"), F.lit(length).alias("length")))

    return F.concat(*[of(length) for length in range(1, run + 1)])


def repeated_lines(docs: DataFrame, run: int = RUN, id_col: str = "doc_id", text_col: str = "text",
                   words: int = WORDS) -> DataFrame:
    """Line numbers (from 0) to delete: ``id_col`` and an array ``gone``, for documents that lose lines.

    Blank lines are passed over: they neither start nor break a run.
    """
    trimmed = F.transform(F.split(F.coalesce(F.col(text_col), F.lit("")), "\n"),
                          lambda line, i: F.struct(F.trim(line).alias("line"), i.alias("no")))
    lines = F.transform(F.filter(trimmed, lambda x: x["line"] != ""),
                        lambda x: F.struct(F.xxhash64(x["line"]).alias("hash"), F.md5(x["line"]).alias("full"),
                                           _words(x["line"], words).alias("words"), x["no"].alias("no")))
    hashed = (docs.select(F.col(id_col).alias("id"), lines.alias("lines"))
              .select("id", "lines", _spans(F.col("lines"), run, words).alias("spans")))

    def window(span: Column) -> Column:
        inside = F.slice(F.col("lines"), span["start"] + 1, span["length"])
        return F.struct(_smallest(F.col("lines"), span)["hash"].alias("mark"),
                        F.md5(F.concat_ws("", F.transform(inside, lambda x: x["full"]))).alias("digest"),
                        F.transform(inside, lambda x: x["no"]).alias("numbers"))

    marks = F.array_distinct(F.transform("spans", lambda s: _smallest(F.col("lines"), s)))
    shared = (hashed.select(F.explode(marks).alias("mark")).groupBy("mark.hash").agg(F.count(F.lit(1)).alias("n"))
              .filter("n > 1").select(F.col("hash").alias("mark")))
    windows = hashed.select("id", F.inline(F.transform("spans", window)))
    runs = stored(windows.join(shared, "mark", "left_semi").select("id", "digest", "numbers"), "line-runs")
    first = (runs.groupBy("digest").agg(F.min(F.struct("id", "numbers")).alias("first"), F.count(F.lit(1)).alias("n"))
             .filter("n > 1").select("digest", "first"))
    later = runs.join(first, "digest").filter(F.struct("id", "numbers") > F.col("first"))
    return (later.select("id", F.explode("numbers").alias("no")).groupBy("id")
            .agg(F.array_sort(F.collect_set("no")).alias("gone")).withColumnRenamed("id", id_col))


def without_repeated_lines(docs: DataFrame, run: int = RUN, id_col: str = "doc_id",
                           text_col: str = "text", words: int = WORDS) -> DataFrame:
    """One row per document: ``id_col``, text without repeated runs, n_lines, n_removed.

    Null texts stay null, with 0 lines.  A document whose lines all go has an
    empty text.  Ids are unique and not null; of rows with one id, either may
    be the first.  Other columns are not read.
    """
    gone = repeated_lines(docs, run, id_col, text_col, words).withColumnRenamed(id_col, "_id")
    lines = F.split("text", "\n")
    kept = F.filter(lines, lambda _, i: ~F.array_contains("gone", i))
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .join(gone, F.col("id") == F.col("_id"), "left")
            .select(F.col("id").alias(id_col),
                    F.when(F.col("gone").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text"),
                    F.coalesce(F.size(lines), F.lit(0)).alias("n_lines"),
                    F.coalesce(F.size("gone"), F.lit(0)).alias("n_removed")))


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the runs of lines that an earlier one has."""
    return without_repeated_lines(read_documents(spark, tables_dir))
