"""Running order counts per buyer and calendar month from the order stream.

Counts are additive, so the stream keeps no state: every micro-batch counts
its own orders per (user, month) and writes those partial counts under its
batch id.  A batch replayed after a restart overwrites its own folder, so it
is counted once; the current totals are the sum of the partial counts.  A late
order simply adds to its own month whenever it arrives, with no watermark and
no state to expire.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mealgrid.operators.common import month_start
from mealgrid.session import new_run_dir
from mealgrid.sources.tables import arriving


def _write_partial_counts(target: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.where(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull())
         .groupBy("user_id", month_start("timestamp").alias("month"))
         .agg(F.count("*").alias("orders_count"))
         .write.mode("overwrite").parquet(f"{target}/batch={batch_id}"))
    return write


def start_monthly_counts(spark: SparkSession, landing: str, target: str, checkpoint: str,
                         files_per_trigger: int = 100):
    orders = arriving(spark, landing, "delivery_orders", files_per_trigger)
    return (orders.writeStream.foreachBatch(_write_partial_counts(target))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def read_monthly_counts(spark: SparkSession, target: str) -> DataFrame:
    """Current totals: partial counts summed per (user, month)."""
    return (spark.read.parquet(target).groupBy("user_id", "month")
            .agg(F.sum("orders_count").cast("long").alias("orders_count")))


def stream_monthly_order_counts(spark: SparkSession, source: str,
                                root: str | None = None) -> DataFrame:
    """Run the monthly count stream over ``source`` until caught up; return the totals."""
    root = root or new_run_dir(spark, "order-stream")
    query = start_monthly_counts(spark, source, f"{root}/counts", f"{root}/_checkpoint")
    query.awaitTermination()
    return read_monthly_counts(spark, f"{root}/counts")


STREAM_MONTHLY_ORDER_COUNTS_SQL = """
SELECT user_id, date_trunc('month', timestamp) AS month, COUNT(*) AS orders_count
FROM delivery_orders WHERE user_id IS NOT NULL AND timestamp IS NOT NULL GROUP BY 1, 2
"""
