"""Change topics as batch or streaming DataFrames.

A topic is read either from Kafka (``format="kafka"``) or from Parquet files
holding the same columns a Kafka source yields (``key, value, topic,
partition, offset, timestamp, timestampType``).  Both give the same
DataFrame, so every decoding operator works on either.  Streams always start
from the earliest offset when no checkpoint exists; with a checkpoint they
resume from it.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dukaflow.schemas import CHANGE_MESSAGES, TRANSACTIONS_TOPIC


FILES_PER_TRIGGER = 1000
OFFSETS_PER_TRIGGER = 50_000_000


@dataclass(frozen=True)
class TopicSource:
    """Where a change topic is read from.

    ``path`` is a Parquet file or folder of topic rows (``format="parquet"``);
    for Kafka, ``options`` carries ``kafka.bootstrap.servers`` and friends.
    ``max_per_trigger`` bounds one micro-batch (files for Parquet, offsets
    for Kafka), so that a long backlog is worked off in steps; by default it is
    ``FILES_PER_TRIGGER`` or ``OFFSETS_PER_TRIGGER``.
    """

    topic: str = TRANSACTIONS_TOPIC
    path: str | None = None
    format: str = "parquet"
    options: dict[str, str] = field(default_factory=dict)
    max_per_trigger: int | None = None


def stream_path(path: str) -> str:
    """A path a file stream accepts for a folder, a glob or a single file.

    A file stream needs a folder or a glob; turning the last character into a
    one-character class makes a plain path a glob that matches a single file too.
    """
    p = path.rstrip("/")
    if any(ch in p for ch in "*?[{"):
        return p
    return f"{p[:-1]}[{p[-1]}]"


def stream_scan(spark: SparkSession, source: TopicSource,
                columns: tuple[str, ...] = ("key", "value", "topic", "partition", "offset")) -> DataFrame:
    """Subscribe to one topic as an unbounded stream of raw key/value bytes with positions."""
    if source.format == "kafka":
        reader = (spark.readStream.format("kafka")
                  .option("subscribe", source.topic)
                  .option("startingOffsets", "earliest")
                  .option("failOnDataLoss", "true"))
        reader = reader.option("maxOffsetsPerTrigger", str(source.max_per_trigger or OFFSETS_PER_TRIGGER))
        for k, v in source.options.items():
            reader = reader.option(k, v)
        df = reader.load()
    else:
        reader = spark.readStream.schema(CHANGE_MESSAGES.schema)
        reader = reader.option("maxFilesPerTrigger", str(source.max_per_trigger or FILES_PER_TRIGGER))
        for k, v in source.options.items():
            reader = reader.option(k, v)
        df = reader.parquet(stream_path(source.path))
    return df.filter(F.col("topic") == F.lit(source.topic)).select(*columns)


def topic_batch(spark: SparkSession, source: TopicSource, all_topics: bool = False) -> DataFrame:
    """The topic's current content as a batch DataFrame (earliest to latest offset)."""
    if source.format == "kafka":
        reader = (spark.read.format("kafka").option("subscribe", source.topic)
                  .option("startingOffsets", "earliest").option("endingOffsets", "latest"))
        for k, v in source.options.items():
            reader = reader.option(k, v)
        df = reader.load()
    else:
        df = spark.read.schema(CHANGE_MESSAGES.schema).parquet(source.path)
    if all_topics:
        return df
    return df.filter(F.col("topic") == F.lit(source.topic))
