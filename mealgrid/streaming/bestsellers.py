"""Each day's best-selling dishes, from the live streams of orders and order lines.

A line and its order may arrive in either order and any time apart, so the join of
the two streams keeps both sides for good, in the RocksDB state store, and yields
each pair once.  Copies of a line are dropped before it.  The units sold that a
micro-batch finds are written under its id: a batch repeated after a stop replaces
its own, and the sum over all batches is the current count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mealgrid.session import new_run_dir
from mealgrid.sources.tables import Tables, arriving
from mealgrid.streaming.order_lines import ROCKSDB_STATE_STORE, STATE_STORE_CONF

UNITS = "day date, dish_id long, units long"


def _write_units(target: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.groupBy("day", "dish_id").agg(F.count("*").alias("units"))
         .write.mode("overwrite").parquet(f"{target}/batch={batch_id}"))
    return write


def start_bestsellers(spark: SparkSession, landing: str, target: str, checkpoint: str, files_per_trigger: int = 100):
    """Start counting units sold per day and dish; the query processes what has arrived and then stops."""
    orders = (arriving(spark, landing, "delivery_orders", files_per_trigger).where(F.col("timestamp").isNotNull())
              .select(F.col("id").alias("order_id"), F.to_date("timestamp").alias("day")))
    lines = (arriving(spark, landing, "orders_composition", files_per_trigger).where(F.col("dish_id").isNotNull())
             .select("id", "order_id", "dish_id").dropDuplicates(["id"]))
    previous = spark.conf.get(STATE_STORE_CONF)
    spark.conf.set(STATE_STORE_CONF, ROCKSDB_STATE_STORE)
    try:
        return (lines.join(orders, "order_id").writeStream.foreachBatch(_write_units(target))
                .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    finally:
        spark.conf.set(STATE_STORE_CONF, previous)


def read_bestsellers(spark: SparkSession, target: str, dishes: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` dishes of the menu sold most on each day so far; of equal ones the smaller id comes first."""
    units = spark.read.schema(UNITS).parquet(target).groupBy("day", "dish_id").agg(F.sum("units").alias("units"))
    best = Window.partitionBy("day").orderBy(F.desc("units"), "dish_id")
    return (units.join(dishes.select(F.col("id").alias("dish_id")), "dish_id", "left_semi")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("day", "rank", "dish_id", "units"))


def stream_daily_bestsellers(spark: SparkSession, source: str, root: str | None = None) -> DataFrame:
    """Run the count over ``source`` until caught up; return each day's ten best-selling dishes."""
    root = root or new_run_dir(spark, "bestsellers")
    start_bestsellers(spark, source, f"{root}/units", f"{root}/_checkpoint").awaitTermination()
    return read_bestsellers(spark, f"{root}/units", Tables(spark, source).dishes)


STREAM_DAILY_BESTSELLERS_SQL = """
WITH sold AS (
  SELECT CAST(o.timestamp AS DATE) AS day, l.dish_id, COUNT(DISTINCT l.id) AS units
  FROM orders_composition l JOIN delivery_orders o ON o.id = l.order_id JOIN dishes d ON d.id = l.dish_id
  WHERE o.timestamp IS NOT NULL GROUP BY 1, 2),
ranked AS (SELECT day, ROW_NUMBER() OVER (PARTITION BY day ORDER BY units DESC, dish_id) AS rank, dish_id, units FROM sold)
SELECT * FROM ranked WHERE rank <= 10
"""
