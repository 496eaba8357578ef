"""Reports about dishes and categories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mealgrid.operators.common import (
    days_before, mean_double, midnight, top_k, ts_lit,
)
from mealgrid.plans.suppliers import _global_mean, dish_line_counts
from mealgrid.schema import DISH_COLUMNS
from mealgrid.sources.tables import Tables


def dishes_with_ingredient(spark: SparkSession, source, text: str = "mushroom") -> DataFrame:
    """Dishes whose ingredient text contains ``text``, case-sensitively; null never matches."""
    return Tables.of(spark, source).dishes.where(F.col("ingredients").contains(text))


DISHES_WITH_INGREDIENT_SQL = "SELECT * FROM dishes WHERE contains(ingredients, 'mushroom')"


def _recent_dish_ids(t: Tables, lines: DataFrame, as_of, days: int) -> DataFrame:
    """Distinct ``dish_id`` values of those lines whose order is dated on or after the cutoff."""
    cutoff = ts_lit(days_before(as_of, days))
    recent = t.orders.where(F.col("timestamp") >= cutoff).select(F.col("id").alias("order_id"))
    pairs = lines.select("order_id", "dish_id").distinct()
    return pairs.join(recent, "order_id", "left_semi").select("dish_id").distinct()


def stale_dishes(spark: SparkSession, source, as_of="2024-12-31", supplier_id: int = 1,
                 days: int = 7) -> DataFrame:
    """A supplier's dishes not in the recent-lines dish list, with ``NOT IN`` semantics.

    The list keeps the null ``dish_id`` of commodity lines; under three-valued
    logic one null in the list makes every ``id NOT IN (list)`` unknown, so the
    result is then empty.  Spark's null-aware anti join evaluates exactly that.
    Only lines that name one of the supplier's own dishes, or none, can decide it, so
    the others are dropped while the lines are scanned.
    """
    t = Tables.of(spark, source)
    mine = t.dishes.where(F.col("supplier_id") == supplier_id)
    hits = mine.select(F.col("id").alias("dish_id"), F.lit(True).alias("_mine"))
    lines = t.lines_stored.join(hits, "dish_id", "left").where(F.col("_mine") | F.col("dish_id").isNull())
    return mine.where(~F.col("id").isin(_recent_dish_ids(t, lines, as_of, days)))


def stale_dishes_intended(spark: SparkSession, source, as_of="2024-12-31",
                          supplier_id: int = 1, days: int = 7) -> DataFrame:
    """A supplier's dishes that no line of an order since the cutoff names."""
    t = Tables.of(spark, source)
    mine = t.dishes.where(F.col("supplier_id") == supplier_id)
    lines = t.lines_stored.join(mine.select(F.col("id").alias("dish_id")), "dish_id", "left_semi")
    return mine.join(_recent_dish_ids(t, lines, as_of, days).withColumnRenamed("dish_id", "id"), "id", "left_anti")


STALE_DISHES_INTENDED_SQL = """
SELECT d.* FROM dishes d WHERE d.supplier_id = 1 AND NOT EXISTS (
  SELECT 1 FROM orders_composition oc JOIN delivery_orders o ON oc.order_id = o.id
  WHERE o.timestamp >= TIMESTAMP '2024-12-24' AND oc.dish_id = d.id)
"""


def widely_offered_dishes(spark: SparkSession, source, more_than: int = 2) -> DataFrame:
    """Dish names offered by more than ``more_than`` suppliers, with mean cost over dish rows."""
    t = Tables.of(spark, source)
    return (t.dishes.groupBy("name")
            .agg(F.countDistinct("supplier_id").alias("supplier_count"),
                 F.avg("cost").cast("double").alias("avg_cost"))
            .where(F.col("supplier_count") > more_than))


WIDELY_OFFERED_DISHES_SQL = """
SELECT name, COUNT(DISTINCT supplier_id) AS supplier_count, AVG(cost)::DOUBLE AS avg_cost
FROM dishes GROUP BY name HAVING COUNT(DISTINCT supplier_id) > 2
"""


def exclusive_dishes(spark: SparkSession, source) -> DataFrame:
    """Dish names offered by exactly one supplier (exact text comparison)."""
    t = Tables.of(spark, source)
    return (t.dishes.groupBy("name")
            .agg(F.countDistinct("supplier_id").alias("supplier_count"))
            .where(F.col("supplier_count") == 1))


EXCLUSIVE_DISHES_SQL = """
SELECT name, COUNT(DISTINCT supplier_id) AS supplier_count FROM dishes
GROUP BY name HAVING COUNT(DISTINCT supplier_id) = 1
"""


def least_ordered_dishes(spark: SparkSession, source) -> DataFrame:
    """All dishes tied for the fewest order lines, zero included."""
    t = Tables.of(spark, source)
    counted = (t.dishes.join(dish_line_counts(t).withColumnRenamed("dish_id", "id"), "id", "left")
               .withColumn("order_count", F.coalesce("lines", F.lit(0)).cast("long")))
    # The minimum is an uncorrelated scalar subquery: computed once, then a literal.
    fewest = counted.agg(F.min("order_count")).scalar()
    return (counted.where(F.col("order_count") == fewest)
            .select(*DISH_COLUMNS, "order_count"))


LEAST_ORDERED_DISHES_SQL = """
WITH c AS (
  SELECT d.*, COUNT(oc.id) AS order_count FROM dishes d
  LEFT JOIN (SELECT DISTINCT * FROM orders_composition) oc ON oc.dish_id = d.id GROUP BY ALL)
SELECT * FROM c WHERE order_count = (SELECT MIN(order_count) FROM c)
"""


def _category_dishes(t: Tables) -> DataFrame:
    """Category links to existing dishes; a repeated link stays repeated."""
    return (t.category_links.select("category_id", "dish_id")
            .join(t.dishes.select(F.col("id").alias("dish_id"), "cost"), "dish_id"))


def premium_categories(spark: SparkSession, source, more_than: int = 10) -> DataFrame:
    """Categories with over ``more_than`` distinct dishes whose linked dishes cost more
    on average (over link rows) than all dishes."""
    t = Tables.of(spark, source)
    stats = (_category_dishes(t).groupBy(F.col("category_id").alias("id"))
             .agg(F.countDistinct("dish_id").alias("dish_count"),
                  F.sum("cost").alias("s"), F.count("*").alias("n")))
    g = _global_mean(t.dishes, "cost")
    chosen = (stats.where((F.col("dish_count") > more_than)
                          & (F.col("s") * g["g_n"] > g["g_sum"] * F.col("n")))
              .select("id", "dish_count",
                      mean_double(F.col("s"), F.col("n")).alias("avg_category_cost")))
    return t.categories.join(chosen, "id").select("id", "name", "dish_count",
                                                  "avg_category_cost")


def top_category(spark: SparkSession, source, k: int = 1) -> DataFrame:
    """The ``k`` categories whose linked dishes appear in the most order lines.

    Lines are counted per dish first; a repeated link then counts its dish's
    lines twice, as the join in the question does.
    """
    t = Tables.of(spark, source)
    per_category = (_category_dishes(t).join(dish_line_counts(t), "dish_id")
                    .groupBy(F.col("category_id").alias("id"))
                    .agg(F.sum("lines").alias("dishes_ordered")))
    ranked = t.categories.join(per_category, "id").select("id", "name", "dishes_ordered")
    return top_k(ranked, k, F.col("dishes_ordered").desc(), F.col("id").asc())


def dishes_ordered_between(spark: SparkSession, source, start="2024-03-01",
                           end="2024-03-31") -> DataFrame:
    """One row per dish line whose order falls in ``[start, end]``, dates read as midnight.

    The upper bound is the first instant of ``end``, as a date compared with a
    timestamp means.
    """
    t = Tables.of(spark, source)
    lo = midnight(start)
    hi = midnight(end)
    orders = (t.orders.where((F.col("timestamp") >= lo) & (F.col("timestamp") <= hi))
              .select(F.col("id").alias("order_id"), F.col("timestamp").alias("order_time"),
                      F.col("status").alias("order_status"), "source_address",
                      "target_address"))
    lines = t.lines_stored.join(orders, "order_id").dropDuplicates(["id"])
    return (lines.join(t.dishes.withColumnRenamed("id", "dish_id"), "dish_id")
            .select(F.col("dish_id").alias("id"), *DISH_COLUMNS[1:], "order_time",
                    "order_status", "source_address", "target_address"))


