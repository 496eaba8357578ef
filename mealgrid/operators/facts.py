"""The order fact table: one wide row per order, written by calendar month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mealgrid.operators.common import commodity_prices, dish_prices
from mealgrid.session import new_run_dir
from mealgrid.sources.store import path_exists
from mealgrid.sources.tables import Tables

UNDATED = "undated"


def order_facts(t: Tables) -> DataFrame:
    """Each order with what its lines name, how it was paid and who delivered it.

    Lines count once however often they were replayed, and those that name no item of the menu
    count in line_count only.
    """
    zero = F.lit(0).cast("long")
    suppliers = F.array_union(F.collect_set("dish_supplier_id"), F.collect_set("commodity_supplier_id"))
    lines = (t.lines.join(dish_prices(t), "dish_id", "left").join(commodity_prices(t), "commodity_id", "left")
             .groupBy(F.col("order_id").alias("id"))
             .agg(F.count("*").alias("line_count"), F.sum("dish_cost").alias("dish_total"),
                  F.sum("commodity_cost").alias("commodity_total"), F.size(suppliers).alias("supplier_count")))
    payments = t.payments.select(F.col("id").alias("payment_id"), F.col("method").alias("payment_method"), F.col("status").alias("payment_status"))
    couriers = t.couriers.select(F.col("id").alias("courier_id"), F.col("rating").alias("courier_rating"))
    counted = [F.coalesce(c, zero).cast("long").alias(c) for c in ("line_count", "dish_total", "commodity_total")]
    return (t.orders.join(lines, "id", "left").join(payments, "payment_id", "left").join(couriers, "courier_id", "left")
            .select("id", "user_id", "timestamp", "status", *counted,
                    (F.coalesce("dish_total", zero) + F.coalesce("commodity_total", zero)).alias("order_total"),
                    F.coalesce("supplier_count", zero).cast("long").alias("supplier_count"),
                    "payment_method", "payment_status", "courier_rating"))


def build_order_facts(spark: SparkSession, source, root: str | None = None, months: list[str] | None = None) -> DataFrame:
    """Write the order facts under ``root``, split by calendar month, and return them as written.

    ``months`` (like '2024-05', or 'undated') limits the run to orders of these months; the others'
    files stay as they are.  A run replaces whole months, so repeating it leaves the same rows, and a month that
    no longer has orders becomes empty.
    """
    root = root or new_run_dir(spark, "order-facts")
    month = F.coalesce(F.date_format("timestamp", "yyyy-MM"), F.lit(UNDATED))
    t = Tables.of(spark, source)
    if months is not None:
        t = t.replace(delivery_orders=t.orders.where(month.isin(months)))
    facts = order_facts(t).withColumn("month", month)
    if path_exists(spark, root):
        # A row without id takes the place of a month that was written before and has no orders now.
        old = spark.read.schema("id long, month string").parquet(root).select("month").distinct()
        if months is not None:
            old = old.where(F.col("month").isin(months))
        gone = old.join(t.orders.select(month.alias("month")).distinct(), "month", "left_anti")
        facts = facts.unionByName(gone, allowMissingColumns=True)
    (facts.hint("rebalance", "month").write.partitionBy("month").mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").parquet(root))
    return spark.read.schema(facts.schema).parquet(root).where(F.col("id").isNotNull()).drop("month")


BUILD_ORDER_FACTS_SQL = """
WITH line AS (SELECT DISTINCT * FROM orders_composition),
fact AS (
  SELECT l.order_id, COUNT(*) AS line_count, SUM(d.cost) AS dish_total, SUM(c.cost) AS commodity_total
  FROM line l LEFT JOIN dishes d ON d.id = l.dish_id LEFT JOIN commodities c ON c.id = l.commodity_id GROUP BY l.order_id),
supplier AS (
  SELECT order_id, COUNT(*) AS supplier_count FROM (
    SELECT l.order_id, d.supplier_id FROM line l JOIN dishes d ON d.id = l.dish_id
    UNION SELECT l.order_id, c.supplier_id FROM line l JOIN commodities c ON c.id = l.commodity_id) GROUP BY order_id)
SELECT o.id, o.user_id, o.timestamp, o.status, COALESCE(f.line_count, 0) AS line_count, COALESCE(f.dish_total, 0) AS dish_total,
       COALESCE(f.commodity_total, 0) AS commodity_total, COALESCE(f.dish_total, 0) + COALESCE(f.commodity_total, 0) AS order_total,
       COALESCE(s.supplier_count, 0) AS supplier_count, p.method AS payment_method, p.status AS payment_status, k.rating AS courier_rating
FROM delivery_orders o LEFT JOIN fact f ON f.order_id = o.id LEFT JOIN supplier s ON s.order_id = o.id
LEFT JOIN payments p ON p.id = o.payment_id LEFT JOIN couriers k ON k.id = o.courier_id
"""
