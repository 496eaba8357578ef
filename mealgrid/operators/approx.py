"""Approximate aggregates over the full line history.

Both use mergeable sketches (HyperLogLog++ and Greenwald-Khanna quantile
summaries) that Spark combines map-side, so their cost stays one pass over the
lines however large or skewed the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mealgrid.operators.common import order_spend
from mealgrid.sources.tables import Tables


def approx_distinct_buyers_per_supplier(spark: SparkSession, source,
                                        rsd: float = 0.01) -> DataFrame:
    """Approximate distinct buyers per existing supplier over all dish lines.

    A buyer is the non-null user of an order holding a line that names one of
    the supplier's dishes.  ``rsd`` is the sketch's relative standard deviation;
    at 0.01 a 5% error is five deviations away, so every supplier of a large
    menu stays within 5% (about 12 KB of sketch per supplier).
    """
    t = Tables.of(spark, source)
    dish_orders = (t.lines_stored
                   .join(t.dishes.select(F.col("id").alias("dish_id"), "supplier_id"), "dish_id")
                   .select("order_id", "supplier_id").distinct())
    buyers = (dish_orders
              .join(t.orders.where(F.col("user_id").isNotNull())
                    .select(F.col("id").alias("order_id"), "user_id"), "order_id")
              .join(t.suppliers.select(F.col("id").alias("supplier_id")), "supplier_id",
                    "left_semi"))
    return buyers.groupBy("supplier_id").agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("approx_buyers"))


APPROX_DISTINCT_BUYERS_PER_SUPPLIER_SQL = """
SELECT d.supplier_id, COUNT(DISTINCT o.user_id)::DOUBLE AS approx_buyers
FROM (SELECT DISTINCT * FROM orders_composition) oc JOIN dishes d ON d.id = oc.dish_id
JOIN delivery_orders o ON o.id = oc.order_id JOIN suppliers s ON s.id = d.supplier_id
WHERE o.user_id IS NOT NULL GROUP BY 1
"""


def approx_order_value_quantiles(spark: SparkSession, source,
                                 quantiles=(0.5, 0.9, 0.99),
                                 accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of order value over orders with at least one line.

    Order value sums the dish and commodity cost of the order's lines.  With
    ``accuracy`` 10000 the rank error is at most 1/10000 of the order count.
    """
    t = Tables.of(spark, source)
    values = order_spend(t).join(
        t.orders.select(F.col("id").alias("order_id")), "order_id", "left_semi")
    qs = [float(q) for q in quantiles]
    summary = values.agg(F.percentile_approx("spend", qs, accuracy).alias("v"))
    return summary.select(F.posexplode("v").alias("i", "order_value")).select(
        F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("i") + 1).alias("quantile"),
        F.col("order_value").cast("double").alias("order_value"))
