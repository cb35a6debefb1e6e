"""Change-topic queries: encoding rows as change records and decoding messages and envelopes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dukaflow.jobs.sqlparts import (
    DECODED_MESSAGES,
    HMS,
    LINE_COLUMN_LIST,
    TOPIC_MESSAGES,
    json_integer,
    json_object_or_null,
)
from dukaflow.operators import changes, sequences, topics
from dukaflow.session import new_run_dir, work_root
from dukaflow.sinks.store import TableStore
from dukaflow.sources import TopicSource, read_input, scan_parallel, topic_batch
from dukaflow.sources.tables import table_path


def _topic_rows(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    # Every topic of the table, as a batch read from the earliest to the latest offset.
    source = TopicSource(path=table_path(tables_dir, table))
    return scan_parallel(topic_batch(spark, source, all_topics=True))


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _topic_rows(spark, tables_dir, "change_messages")


def _envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _topic_rows(spark, tables_dir, "change_envelopes")


def decode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed transaction lines decoded from the change topic; rejected messages go to a quarantine table."""
    decoded = changes.decode_lines(_messages(spark, tables_dir).filter(
        F.col("topic") == F.lit(changes.TRANSACTIONS_TOPIC)))
    store = TableStore(spark, new_run_dir(spark, "decode_messages"))
    # Decode once into the store; the quarantine and the result are read from it.
    store.replace({"decoded": decoded})
    written = store.read("decoded")
    store.replace({"rejected": changes.rejected_messages(written)})
    return changes.accepted_lines(written)


def decode_date_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dates and 'HH:mm:ss' times decoded from every JSON-object message of the topic."""
    return changes.decode_date_time(_messages(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str, allowed_days: int = 1) -> DataFrame:
    """Accepted messages whose order date lies more than ``allowed_days`` behind their partition's dates so far."""
    accepted, _ = changes.decode_messages(_messages(spark, tables_dir))
    # The running maximum reads its input twice (rows and block summaries): decode the
    # JSON once and keep the three columns it needs in the shared checkpoint folder.
    work_root(spark)
    positions = accepted.select("partition", "offset", "order_date").checkpoint()
    seen = sequences.running_max_before(positions, "partition", "offset", "order_date", "seen_date")
    days = F.datediff("seen_date", "order_date")
    return (seen.filter(F.col("seen_date").isNotNull() & (days > allowed_days))
            .select("partition", "offset", "order_date", "seen_date", days.cast("int").alias("days_late")))


def message_field_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields and JSON types that the change topics carry, and which of them decoding keeps."""
    return topics.message_field_report(_messages(spark, tables_dir))


def capture_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long lines took from the shop to the topic, per day of arrival."""
    work_root(spark)
    # Two small columns, read several times: decode the JSON once.
    return topics.capture_delay(topics.capture_delays(_messages(spark, tables_dir)).checkpoint())


def change_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every transaction row as a flat JSON change record."""
    return changes.change_records(read_input(spark, tables_dir, "transaction_lines"))


def unwrap_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Operation and after image of every insert, snapshot read and update envelope."""
    return changes.unwrap_changes(_envelopes(spark, tables_dir))


def route_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Envelopes of the allow-listed transaction table with their routed topic name."""
    return changes.route_tables(_envelopes(spark, tables_dir))


def op_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Envelopes per topic and operation, so updates and deletes are visible."""
    return changes.op_report(_envelopes(spark, tables_dir))


def mirror_customer_accounts_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current customer accounts from all their change envelopes at once."""
    return changes.mirror_accounts(changes.account_events(_envelopes(spark, tables_dir)))


DECODE_MESSAGES_SQL = f"""
SELECT "partition", "offset", {LINE_COLUMN_LIST} FROM {DECODED_MESSAGES} WHERE reason IS NULL
"""

DECODE_DATE_TIME_SQL = f"""
SELECT "partition", "offset",
       CAST(DATE '1970-01-01' + {json_integer("j", "order_date", "INTEGER")} AS DATE) AS order_date,
       {HMS.format(c="t")} AS order_time
FROM (SELECT *, CASE WHEN ot >= 0 AND ot < 86400000000 THEN ot END AS t
      FROM (SELECT *, {json_integer("j", "order_time", "BIGINT")} AS ot FROM {TOPIC_MESSAGES}))
WHERE j IS NOT NULL
"""

LATE_ARRIVALS_SQL = f"""
SELECT "partition", "offset", order_date, seen_date, CAST(seen_date - order_date AS INTEGER) AS days_late
FROM (SELECT "partition", "offset", order_date,
             max(order_date) OVER (PARTITION BY "partition" ORDER BY "offset"
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen_date
      FROM {DECODED_MESSAGES} WHERE reason IS NULL)
WHERE seen_date IS NOT NULL AND seen_date - order_date > 1
"""

_OBJECTS = ("(SELECT topic, timestamp, " + json_object_or_null("decode(value)") + " AS j FROM change_messages)")
_TEXT_FIELDS = "'customer_name', 'crm', 'location', 'invoice_number', 'product_name', 'product_code'"
_NUMBER_FIELDS = ("'credit_limit', 'invoice_number', 'order_date', 'order_time', 'quantity', 'weight', 'total_weight', "
                  "'price', 'total_price'")

MESSAGE_FIELD_REPORT_SQL = f"""
SELECT topic, field, json_type, CAST(count(*) AS BIGINT) AS messages, min(timestamp) AS first_seen, max(timestamp) AS last_seen,
       topic = 'shopdb.public.transactions' AND (
         json_type = 'null' AND field IN ({_TEXT_FIELDS}, {_NUMBER_FIELDS}) OR json_type = 'string' AND field IN ({_TEXT_FIELDS})
         OR json_type = 'number' AND field IN ({_NUMBER_FIELDS})) AS fits
FROM (SELECT topic, timestamp, field, CASE t WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
                                             WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS json_type
      FROM (SELECT topic, timestamp, field, json_type(j, '$."' || field || '"') AS t
            FROM (SELECT topic, timestamp, j, unnest(json_keys(j)) AS field FROM {_OBJECTS} WHERE j IS NOT NULL)))
GROUP BY 1, 2, 3
"""

CAPTURE_DELAY_SQL = f"""
SELECT arrival_date, CAST(count(*) AS BIGINT) AS messages, quantile_disc(delay, 0.5) AS median_delay,
       quantile_disc(delay, 0.99) AS p99_delay, max(delay) AS max_delay
FROM (SELECT CAST(timezone('UTC', m.timestamp) + INTERVAL 3 HOUR AS DATE) AS arrival_date,
             epoch_us(m.timestamp) + 10800000000 - (order_date - DATE '1970-01-01') * 86400000000 - order_time AS delay
      FROM {DECODED_MESSAGES} d JOIN change_messages m ON m.topic = 'shopdb.public.transactions'
           AND m."partition" = d."partition" AND m."offset" = d."offset"
      WHERE reason IS NULL AND order_time >= 0 AND order_time < 86400000000)
GROUP BY 1
"""

_ENVELOPES = ("(SELECT topic, \"partition\", \"offset\", value IS NULL AS tombstone, "
              + json_object_or_null("decode(value)") + " AS j FROM change_envelopes)")

OP_REPORT_SQL = f"""
SELECT topic, CASE WHEN tombstone THEN 'tombstone'
                   WHEN j IS NOT NULL AND json_type(j, '$.op') = 'VARCHAR' THEN json_extract_string(j, '$.op')
                   ELSE 'invalid' END AS op,
       CAST(count(*) AS BIGINT) AS envelopes
FROM {_ENVELOPES} GROUP BY 1, 2
"""

ROUTE_TABLES_SQL = f"""
SELECT "partition", "offset", sch || '.' || tbl AS qualified_table, srv || '.' || sch || '.' || tbl AS routed_topic
FROM (SELECT "partition", "offset", json_extract_string(j, '$.source.schema') AS sch,
             json_extract_string(j, '$.source.table') AS tbl, json_extract_string(j, '$.source.name') AS srv
      FROM {_ENVELOPES} WHERE j IS NOT NULL)
WHERE sch IS NOT NULL AND tbl IS NOT NULL AND sch || '.' || tbl IN ('public.transactions')
"""

# Account events by customer, the latest as number 1.
ACCOUNT_EVENTS = f"""(
  SELECT *, row_number() OVER (PARTITION BY crm ORDER BY ts DESC NULLS LAST, lsn DESC NULLS LAST,
                                                        "partition" DESC, "offset" DESC) AS rn
  FROM (SELECT "partition", "offset", json_extract_string(j, '$.op') AS op,
               CASE WHEN json_extract_string(j, '$.op') = 'd'
                    THEN json_extract_string(j, '$.before.crm') ELSE json_extract_string(j, '$.after.crm') END AS crm,
               TRY_CAST(json_extract_string(j, '$.source.ts_ms') AS BIGINT) AS ts,
               TRY_CAST(json_extract_string(j, '$.source.lsn') AS BIGINT) AS lsn,
               json_extract_string(j, '$.after.customer_name') AS customer_name,
               json_extract_string(j, '$.after.location') AS location,
               TRY_CAST(json_extract_string(j, '$.after.credit_limit') AS DECIMAL(18, 2)) AS credit_limit
        FROM {_ENVELOPES} WHERE j IS NOT NULL AND json_extract_string(j, '$.source.table') = 'customer_accounts')
  WHERE crm IS NOT NULL)"""

MIRROR_CUSTOMER_ACCOUNTS_SQL = f"""
SELECT crm, customer_name, location, credit_limit FROM {ACCOUNT_EVENTS}
WHERE rn = 1 AND (op IS NULL OR op <> 'd')
"""
