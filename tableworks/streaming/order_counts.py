"""Per-customer order counts kept current from a stream of orders.

Orders are read with Structured Streaming from the files of the orders
table (in arrival order, ``maxFilesPerTrigger`` files per micro-batch) and
counted per customer in the streaming state store. Each micro-batch writes
the counts that changed to a :class:`~tableworks.streaming.batch_log.BatchLog`.
Offsets and state live in the checkpoint folder, so a stop and restart neither
loses nor double-counts an order. Counts only grow, so the current
count of a customer is the largest it has in the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableworks.session import new_run_dir
from tableworks.sources.parquet import stream_table, table_path
from tableworks.spec import SALES_ORDERS
from tableworks.streaming.batch_log import BatchLog


def counts_stream(spark: SparkSession, orders_path: str, files_per_trigger: int = 64) -> DataFrame:
    """Streaming running counts per non-null customer id (exact string)."""
    orders = stream_table(spark, orders_path, SALES_ORDERS.schema, files_per_trigger)
    return (
        orders.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("order_count"))
    )


def _log(spark: SparkSession, state_dir: str) -> BatchLog:
    return BatchLog(spark, state_dir, "counts_log", "customer_id string, order_count bigint",
                    lambda rows: rows.groupBy("customer_id").agg(F.max("order_count").alias("order_count")))


def update_counts(spark: SparkSession, orders_path: str, state_dir: str, files_per_trigger: int = 64,
                  compact_every: int = 50) -> DataFrame:
    """Process every order file not yet counted, then return the current counts table.

    ``state_dir`` holds the checkpoint, the counts log and its snapshots; run
    again with the same folder after new files arrive or after a stop.
    """
    _log(spark, state_dir).follow(counts_stream(spark, orders_path, files_per_trigger), output_mode="update")
    compact_counts(spark, state_dir, compact_every)
    return current_counts(spark, state_dir)


def current_counts(spark: SparkSession, state_dir: str) -> DataFrame:
    """The latest count of every customer."""
    return _log(spark, state_dir).current()


def compact_counts(spark: SparkSession, state_dir: str, every: int = 50) -> int | None:
    """Write a snapshot of the counts if it is due, see :meth:`BatchLog.compact`."""
    return _log(spark, state_dir).compact(every)


def run_streaming_customer_order_counts(spark: SparkSession, source_dir: str, state_dir: str | None = None) -> DataFrame:
    return update_counts(spark, table_path(source_dir, "sales_orders"),
                         state_dir or new_run_dir(spark, "streaming_customer_order_counts"))


STREAMING_CUSTOMER_ORDER_COUNTS_SQL = """
SELECT customer_id, COUNT(*) AS order_count FROM sales_orders
WHERE customer_id IS NOT NULL GROUP BY customer_id
"""
