"""One incremental run of the whole flow.

1. New order requests become numbered lines appended to the transaction
   table; their change records go to the topic in the same commit.  Before
   that, the existing lines are published once, the way a capture starts with
   a snapshot of the table.
2. The streaming staging job resumes from its checkpoint and processes only
   the records that arrived since, then stops.
3. The seven warehouse tables are conformed and replaced as one snapshot.

All state lives under one root folder: ``source`` (transaction table, order
map, topic), ``staging``, ``warehouse`` and ``checkpoints``.  Any failing step
raises and fails the run.  Every step looks up in the commit log or checkpoint
what is done, and files of a write that never reached its commit are not read,
so a run may stop anywhere and be repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dukaflow.plans import ingest
from dukaflow.plans.staging import compact_staging, read_staging
from dukaflow.schemas import TRANSACTION_LINES, WAREHOUSE_TABLES
from dukaflow.sinks import warehouse as wh
from dukaflow.sinks.store import TableStore
from dukaflow.sources import TopicSource
from dukaflow.streaming.capture import TOPIC_TABLE, publish_records
from dukaflow.streaming.staging import stream_star_schema

SNAPSHOT = "snapshot"
# Micro-batches that staging may consist of before a run folds them into one version.
MOST_CONTRIBUTIONS = 30


class EtlFolders:
    """Stores and checkpoint of one deployment of the flow under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = root.rstrip("/")
        self.source = TableStore(spark, f"{self.root}/source")
        self.staging = TableStore(spark, f"{self.root}/staging")
        self.warehouse = TableStore(spark, f"{self.root}/warehouse")
        self.checkpoint = f"{self.root}/checkpoints/staging"

    def topic(self) -> TopicSource:
        # Committed folders only: a stopped run may have left others beside them.
        commits = [p.rsplit("/", 1)[1] for p in self.source.paths(TOPIC_TABLE)]
        return TopicSource(path=f"{self.source.root}/{TOPIC_TABLE}/{{{','.join(commits)}}}")


def incremental_etl(spark: SparkSession, folders: EtlFolders, requests: DataFrame, customers: DataFrame,
                    products: DataFrame, existing_lines: str | None = None) -> DataFrame:
    """Ingest, capture, stage and publish; rows written per warehouse table."""
    source = folders.source
    ingest.create_source_table(source, existing_lines)
    if not source.committed_batches(SNAPSHOT):
        # No order is taken in before this commit, so the table still is what it was at first.
        publish_records(source, source.read(ingest.TRANSACTIONS, TRANSACTION_LINES.schema), 0, SNAPSHOT)
    ingest.ingest_orders(spark, source, requests, customers, products, publish=True)
    # The topic carries records captured from the table itself: every record is a line.
    stream_star_schema(spark, folders.topic(), folders.staging, folders.checkpoint, strict=False)
    if max(len(folders.staging.paths(n)) for n in WAREHOUSE_TABLES) > MOST_CONTRIBUTIONS:
        compact_staging(folders.staging)
    wh.publish_tables(folders.warehouse, {n: read_staging(folders.staging, n) for n in WAREHOUSE_TABLES})
    report = wh.publish_report(folders.warehouse, list(WAREHOUSE_TABLES))
    return report.select("table_name", F.col("rows_written"))
