"""What a change topic carries, and how late it carries it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dukaflow.functions import encode_date, is_json_object, local_date, local_wall_clock_micros, time_in_range
from dukaflow.operators import changes
from dukaflow.operators.percentiles import exact_percentiles
from dukaflow.schemas import LINE_JSON_SCHEMA, MICROS_PER_DAY, TRANSACTIONS_TOPIC

# JSON type of a parsed value by the first letters of its Spark type; all other types are numbers.
JSON_TYPES = {"VOID": "null", "STRING": "string", "BOOLEAN": "boolean", "OBJECT": "object", "ARRAY": "array"}


def message_field_report(messages: DataFrame, topic: str = TRANSACTIONS_TOPIC) -> DataFrame:
    """Messages per topic, field and JSON type, when they came, and whether decoding a line of ``topic`` keeps the field.

    Fields are found in the data: no schema is needed, and unknown fields are listed
    like known ones.  Values that are no JSON object are left out.
    """
    text = F.col("value").cast("string")
    fields = messages.filter(is_json_object(text)).select(
        "topic", "timestamp", F.explode(F.from_json(text, "map<string, variant>")).alias("field", "v"))
    kind = F.lit("number")
    for start, name in JSON_TYPES.items():
        kind = F.when(F.schema_of_variant("v").startswith(start), name).otherwise(kind)
    report = (fields.withColumn("json_type", F.when(F.col("v").isNull(), "null").otherwise(kind))
              .groupBy("topic", "field", "json_type")
              .agg(F.count(F.lit(1)).alias("messages"), F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen")))
    texts = [f.name for f in LINE_JSON_SCHEMA if isinstance(f.dataType, T.StringType)]
    numbers = [f.name for f in LINE_JSON_SCHEMA if f.name not in texts] + list(changes.NUMBER_OR_TEXT)
    field, json_type = F.col("field"), F.col("json_type")
    fits = (F.col("topic") == topic) & ((json_type == "null") & field.isin(LINE_JSON_SCHEMA.fieldNames())
                                        | (json_type == "string") & field.isin(texts)
                                        | (json_type == "number") & field.isin(numbers))
    return report.withColumn("fits", fits)


def capture_delays(messages: DataFrame, topic: str = TRANSACTIONS_TOPIC) -> DataFrame:
    """arrival_date (local) and delay in microseconds of every line whose time of day is known."""
    decoded = changes.decode_lines(messages.filter(F.col("topic") == topic), keep=("timestamp",))
    ordered = encode_date("order_date").cast("long") * MICROS_PER_DAY + time_in_range("order_time")
    return (changes.accepted_lines(decoded, keep=("timestamp",))
            .select(local_date("timestamp").alias("arrival_date"), (local_wall_clock_micros("timestamp") - ordered).alias("delay"))
            .filter("delay is not null"))


def capture_delay(delays: DataFrame) -> DataFrame:
    """Per day of arrival: messages, and the median, 99th percentile and greatest of their delays, all exact."""
    totals = delays.groupBy("arrival_date").agg(F.count(F.lit(1)).alias("messages"), F.max("delay").alias("max_delay"))
    ranks = exact_percentiles(delays, "arrival_date", "delay", {"median_delay": 50, "p99_delay": 99})
    return totals.join(ranks, "arrival_date").select("arrival_date", "messages", "median_delay", "p99_delay", "max_delay")
