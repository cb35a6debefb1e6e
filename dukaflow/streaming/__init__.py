"""Restartable Structured Streaming jobs over change topics.

Every job reads its topic from the earliest offset when its checkpoint is
new and resumes from the checkpoint otherwise.  Micro-batches are written
through ``foreachBatch`` into a ``TableStore`` keyed by the query's own id and
the batch id, so a replayed batch is skipped and a restart neither loses nor
repeats rows.  A new checkpoint makes a new query: it reads its topic from the
start and adds everything to the store again.
``run_query`` waits for a query and raises its failure, if any.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def writer_of(batch: DataFrame) -> str:
    """Names the streaming query that a ``foreachBatch`` batch belongs to; it lasts as long as its checkpoint."""
    return "stream-" + batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")


def start(writer: DataStreamWriter, checkpoint: str, available_now: bool = True,
          processing_time: str | None = None) -> StreamingQuery:
    """Start a query with its checkpoint; by default it stops once the available input is processed."""
    writer = writer.option("checkpointLocation", checkpoint)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_query(query: StreamingQuery) -> StreamingQuery:
    """Wait for the query to finish and raise the failure of any micro-batch."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
    return query
