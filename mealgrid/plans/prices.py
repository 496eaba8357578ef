"""Reports that value sales at the prices of their time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mealgrid.operators.asof import as_of
from mealgrid.sources.tables import Tables


def price_order_lines(spark: SparkSession, source, prices: DataFrame) -> DataFrame:
    """Every order line at the prices in force when it was ordered.

    The menu holds only today's prices, so revenue worked out from it changes with every
    new price.  ``prices`` has one row per price: kind ('dish' or 'commodity'), item_id, since and
    price, in any order.  A line was ordered when its order was; if that is unknown the latest
    price holds, and before an item's first price the first.  A price is null if the line names no item on
    the menu; line_value adds both up, a missing one as 0.  Copies of a line count once.
    """
    t = Tables.of(spark, source)
    lines = t.lines.join(t.orders.select(F.col("id").alias("order_id"), F.col("timestamp").alias("ordered_at")), "order_id", "left")
    for kind, menu in (("dish", t.dishes), ("commodity", t.commodities)):
        key, price = f"{kind}_id", f"{kind}_price"
        history = prices.where(F.col("kind") == kind).select(F.col("item_id").alias(key), "since", F.col("price").alias(price))
        history = history.join(menu.select(F.col("id").alias(key)), key, "left_semi")
        lines = as_of(lines, history, key, "ordered_at", "since", price)
    zero = F.lit(0).cast("long")
    return lines.select("id", "order_id", "ordered_at", "dish_price", "commodity_price",
                        (F.coalesce("dish_price", zero) + F.coalesce("commodity_price", zero)).alias("line_value"))
