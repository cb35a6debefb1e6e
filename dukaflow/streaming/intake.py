"""Order intake as a stream: requests are priced, numbered and appended as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dukaflow.plans import ingest
from dukaflow.schemas import ORDER_REQUESTS
from dukaflow.sinks.store import TableStore
from dukaflow.sources.topics import FILES_PER_TRIGGER, stream_path
from dukaflow.streaming import run_query, start


def stream_order_intake(spark: SparkSession, requests_path: str, store: TableStore, checkpoint: str, customers: DataFrame,
                        products: DataFrame, files_per_trigger: int = FILES_PER_TRIGGER) -> None:
    """Take in all available requests, each micro-batch joined with the catalogs as they are then.

    What was taken in before is looked up in the intake's own lists, not in stream
    state: a request that is repeated, at once or after years, adds nothing, a late
    line joins its order's invoice, and so does a micro-batch that runs again.
    """
    requests = (spark.readStream.schema(ORDER_REQUESTS.schema).option("maxFilesPerTrigger", str(files_per_trigger))
                .parquet(stream_path(requests_path)))

    def take_in(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            ingest.ingest_orders(batch.sparkSession, store, batch, customers, products, keep_order_lines=True)
        finally:
            batch.unpersist()

    run_query(start(requests.writeStream.foreachBatch(take_in), checkpoint))
