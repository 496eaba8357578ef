"""Physical layout of the large tables for fast scans.

Orders are partitioned on disk by calendar month, so a time-range report reads
only the months it needs, and sorted by buyer and time inside each file, so
Parquet min/max statistics skip row groups for a user lookup.  Lines are
range-clustered by order id, so each file covers a narrow range of orders and
a join on ``order_id`` reads few row groups per order range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mealgrid.operators.common import month_start
from mealgrid.schema import SCHEMAS
from mealgrid.session import new_run_dir
from mealgrid.sources.tables import Tables

ORDERS_LAID_OUT = T.StructType(SCHEMAS["delivery_orders"].fields
                               + [T.StructField("order_month", T.DateType())])


def write_orders_by_month(orders: DataFrame, path: str) -> None:
    """Write orders partitioned by ``order_month`` and sorted by user and time.

    Range partitioning on (month, user, time, id) keeps every task's output to
    a few months and splits a hot buyer's orders across tasks by time and id,
    so no task writes a whole month or a whole account.  Undated orders land in the
    null partition.
    """
    keys = ["order_month", "user_id", "timestamp", "id"]
    (orders.withColumn("order_month", F.to_date(month_start("timestamp")))
     .repartitionByRange(*keys).sortWithinPartitions(*keys)
     .write.partitionBy("order_month").parquet(path))


def write_lines_by_order(lines: DataFrame, path: str) -> None:
    """Write lines range-clustered and sorted by ``order_id``.

    The range key also holds the line id, so an order with a very large number
    of lines is split across tasks instead of being written by one.
    """
    keys = ["order_id", "id"]
    lines.repartitionByRange(*keys).sortWithinPartitions(*keys).write.parquet(path)


def read_orders_by_month(spark: SparkSession, path: str) -> DataFrame:
    """Orders read back from the month layout, with ``order_month`` as a date."""
    return spark.read.schema(ORDERS_LAID_OUT).parquet(path)


def write_layout(spark: SparkSession, source, root: str | None = None) -> DataFrame:
    """Lay out orders by month and lines by order, then read the orders back."""
    t = Tables.of(spark, source)
    root = root or new_run_dir(spark, "layout")
    write_orders_by_month(t.orders, f"{root}/delivery_orders")
    write_lines_by_order(t.lines_stored, f"{root}/orders_composition")
    return read_orders_by_month(spark, f"{root}/delivery_orders")
