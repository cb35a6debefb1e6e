"""Stock levels kept from two topics: counted moves and the sales of the transaction topic.

Each topic is a stream of its own and every micro-batch adds its sums per product and
day.  Levels are worked out when they are read, so a line that comes late changes the
level of its day and of all later ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dukaflow.operators import stock
from dukaflow.plans.staging import read_staged
from dukaflow.sinks.store import TableStore
from dukaflow.sources import TopicSource, scan_parallel, stream_scan
from dukaflow.streaming import run_query, start, writer_of
from dukaflow.streaming.staging import stream_star_schema

MOVES = "stock_moves"
MOVES_TOPIC = "shopdb.public.stock_moves"
SALES = "inventory_track"


def track_stock(spark: SparkSession, moves: TopicSource, sales: TopicSource, store: TableStore, checkpoint: str) -> None:
    """Add all available moves and sales to the store; a later call goes on where this one stopped."""
    messages = stream_scan(spark, moves, ("value", "timestamp"))
    writer = messages.writeStream.foreachBatch(lambda df, batch_id: store.append(
        {MOVES: stock.stock_moves(scan_parallel(df))}, batch_id, writer_of(df), note="moves"))
    run_query(start(writer, f"{checkpoint}/moves"))
    stream_star_schema(spark, sales, store, f"{checkpoint}/sales", (SALES,), with_rejected=False)


def stock_levels(store: TableStore) -> DataFrame:
    """Moves, sales and level of every product on each day that has either."""
    # Days on which only lines without a quantity came have no sale.
    sold = read_staged(store, SALES).filter("total_quantity is not null")
    return stock.stock_levels(store.read(MOVES, "product_code string, day date, moved long"),
                              sold.select("product_code", F.col("order_date").alias("day"), F.col("total_quantity").alias("sold")))
