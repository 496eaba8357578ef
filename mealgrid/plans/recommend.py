"""What dishes go together: recommendations for users, and pairs for combined offers."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mealgrid.operators.common import midnight, stored
from mealgrid.sources.tables import Tables


def next_dish(tastes: DataFrame, neighbours: int) -> DataFrame:
    """How likely another dish of the same user is ``then`` if one is ``dish_id``.

    ``tastes`` has user_id, dish_id and lines.  Every line of a user speaks for the user's other lines,
    weighed so that each line counts once however much its user orders.  If all users chose alike, the
    likeliest next dishes would be the most popular ones; where tastes differ, they are those
    of users who share a dish.  The ``neighbours`` likeliest are kept for each dish.  Every user's dishes are paired
    with each other, so ``tastes`` should hold a limited number of them.
    """
    baskets = tastes.groupBy("user_id").agg(F.collect_list(F.struct("dish_id", "lines")).alias("_dishes"), F.sum("lines").alias("_all"))
    # A pair weighs the same either way round, so only one of both is counted.
    pairs = (baskets.where("_all > 1").select("_all", "_dishes", F.explode("_dishes").alias("_one"))
             .select("_all", "_one", F.explode("_dishes").alias("_other")).where("_one.dish_id <= _other.dish_id"))
    same = (F.col("_one.dish_id") == F.col("_other.dish_id")).cast("int")
    half = (pairs.groupBy(F.col("_one.dish_id").alias("a"), F.col("_other.dish_id").alias("b"))
            .agg(F.sum(F.col("_one.lines") * (F.col("_other.lines") - same) / (F.col("_all") - 1)).alias("_weight")))
    counts = half.select("_weight", F.explode(F.array_distinct(F.array(
        F.struct(F.col("a").alias("dish_id"), F.col("b").alias("then")), F.struct(F.col("b").alias("dish_id"), F.col("a").alias("then"))))).alias("_way"))
    counts = counts.select("_way.*", "_weight")
    dish = Window.partitionBy("dish_id")
    return (counts.withColumn("chance", F.col("_weight") / F.sum("_weight").over(dish)).where("chance > 0")
            .withColumn("_rank", F.row_number().over(dish.orderBy(F.desc("chance"), "then")))
            .where(F.col("_rank") <= neighbours).select("dish_id", "then", "chance"))


def most_voted(baskets: DataFrame, model: DataFrame, k: int, users_at_once: int = 500) -> DataFrame:
    """Each user's ``k`` dishes with the most votes, as an array with the best first.

    ``baskets`` has user_id and the arrays dishes and lines; every line votes for what ``model`` (see ``next_dish``) has for
    its dish.  A user's votes are counted where the basket lies, so none of them are shuffled; for that every
    task gets the model, which is as large as the menu times its neighbours, however many users there are.
    """
    rows = model.toArrow().sort_by([("dish_id", "ascending"), ("then", "ascending")])
    shared = baskets.sparkSession.sparkContext.broadcast([rows[c].to_numpy() for c in ("dish_id", "then", "chance")])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dish, then, chance = shared.value
        menu, code = np.unique(then, return_inverse=True)
        for batch in batches:
            for at in range(0, batch.num_rows, users_at_once):
                part = batch.slice(at, users_at_once)
                sizes = part["dishes"].value_lengths().to_numpy()
                dishes, lines = (part[c].flatten().to_numpy() for c in ("dishes", "lines"))
                start, end = np.searchsorted(dish, dishes), np.searchsorted(dish, dishes, "right")
                found = end - start
                # The model's rows for each dish, one run after the other.
                row = np.arange(found.sum()) + np.repeat(start - np.cumsum(found) + found, found)
                user = np.repeat(np.repeat(np.arange(len(sizes)), sizes), found)
                key, group = np.unique(user * len(menu) + code[row], return_inverse=True)
                votes = np.bincount(group, np.repeat(lines, found) * chance[row], len(key))
                user, place = np.divmod(key, max(len(menu), 1))
                order = np.lexsort((place, -votes, user))
                user, place = user[order], place[order]
                first = np.arange(len(user)) - np.searchsorted(user, user) < k
                ends = np.searchsorted(user[first], np.arange(len(sizes) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([part["user_id"], pa.ListArray.from_arrays(ends, menu[place[first]])], ["user_id", "then"])

    return baskets.select("user_id", "dishes", "lines").mapInArrow(count, "user_id long, then array<long>")


def recommend_dishes(spark: SparkSession, source, k: int = 10, as_of: dt.date | str = "2024-12-01", most: int = 30,
                     neighbours: int = 50) -> DataFrame:
    """``k`` dishes for every user that they are likely to order next, best first.

    Learned from lines in orders before ``as_of``.  Each of the ``most`` dishes that a user ordered most often
    votes for those that its other buyers order (see ``next_dish``), itself included, so favourites
    can come back.  Places left over, and all those of users without orders, go to the
    dishes sold most; there are fewer than ``k`` only if the menu has fewer.
    """
    t = Tables.of(spark, source)
    dishes = t.dishes.select(F.col("id").alias("dish_id"))
    before = t.orders.where((F.col("timestamp") < midnight(as_of)) & F.col("user_id").isNotNull())
    sold = t.lines.where(F.col("dish_id").isNotNull()).groupBy("order_id", "dish_id").agg(F.count("*").alias("_lines"))
    ordered = (sold.join(before.select(F.col("id").alias("order_id"), "user_id"), "order_id").join(dishes, "dish_id", "left_semi")
               .groupBy("user_id", "dish_id").agg(F.sum("_lines").alias("lines")))
    bought = stored(ordered, "tastes")
    user = Window.partitionBy("user_id")
    tastes = (bought.withColumn("_rank", F.row_number().over(user.orderBy(F.desc("lines"), "dish_id")))
              .where(F.col("_rank") <= most).drop("_rank"))

    baskets = (tastes.groupBy("user_id").agg(F.sort_array(F.collect_list(F.struct("dish_id", "lines"))).alias("_items"))
               .select("user_id", F.col("_items.dish_id").alias("dishes"), F.col("_items.lines").alias("lines")))
    own = most_voted(baskets, next_dish(tastes, neighbours), k)

    # Twice k dishes are enough to fill k places with ones not there yet.
    popular = (dishes.join(bought.groupBy("dish_id").agg(F.sum("lines").alias("lines")), "dish_id", "left")
               .orderBy(F.desc_nulls_last("lines"), "dish_id").limit(2 * k))
    best = popular.agg(F.transform(F.sort_array(F.collect_list(F.struct(-F.coalesce("lines", F.lit(0)), "dish_id"))),
                                   lambda d: d["dish_id"])).scalar()
    picked = F.coalesce("then", F.array().cast("array<bigint>"))
    filled = F.slice(F.concat(picked, F.array_except(best, picked)), 1, k)
    return (t.users.select(F.col("id").alias("user_id")).join(own, "user_id", "left")
            .select("user_id", F.posexplode(filled).alias("_at", "dish_id"))
            .select("user_id", (F.col("_at") + 1).alias("rank"), "dish_id"))


def basket_pairs(items: DataFrame, basket: str, item: str, block: int = 64) -> DataFrame:
    """Pairs of different items in the same basket, as a < b, one row for each basket that holds both.

    ``items`` has one row per basket and item.  A basket of up to ``block`` items is paired where it
    stands.  A larger one is cut into blocks of that size, and pairs of blocks are dealt to tasks, so not even
    one basket with everything on the menu is the work of a single task.
    """
    baskets = items.groupBy(basket).agg(F.sort_array(F.collect_set(item)).alias("_items"))

    def pairs(df: DataFrame) -> DataFrame:
        return df.select("_left", F.explode("_right").alias("b")).select(F.explode("_left").alias("a"), "b").where("a < b")

    small = baskets.where(F.size("_items") <= block).select(F.col("_items").alias("_left"), F.col("_items").alias("_right"))
    starts = F.sequence(F.lit(1), F.size("_items"), F.lit(block))
    blocks = (baskets.where(F.size("_items") > block)
              .select(basket, F.posexplode(F.transform(starts, lambda at: F.slice("_items", at, block))).alias("_at", "_left")))
    others = blocks.select(basket, F.col("_at").alias("_to"), F.col("_left").alias("_right"))
    large = blocks.join(others, basket).where("_at <= _to").repartition(basket, "_at", "_to").select("_left", "_right")
    return pairs(small).unionByName(pairs(large))


def dishes_bought_together(spark: SparkSession, source) -> DataFrame:
    """Dishes that orders contain together, and how much more often than by chance.

    One row per pair of dishes of the menu (dish_a < dish_b) in at least one order.  share_a is the share of
    the orders with dish_a that also contain dish_b, share_b the reverse; lift compares
    orders_together with what independent choices would give (1: no connection).  Several
    lines with the same dish count as one, and canceled orders count too.
    """
    t = Tables.of(spark, source)
    items = (t.lines_stored.where(F.col("dish_id").isNotNull()).select("order_id", "dish_id").distinct()
             .join(t.orders.select(F.col("id").alias("order_id")), "order_id", "left_semi")
             .join(t.dishes.select(F.col("id").alias("dish_id")), "dish_id", "left_semi"))
    items = stored(items, "baskets")
    orders = items.groupBy("dish_id").agg(F.count("*").alias("n"))
    both = basket_pairs(items, "order_id", "dish_id").groupBy("a", "b").agg(F.count("*").alias("orders_together"))
    total = items.agg(F.count_distinct("order_id")).scalar()
    return (both.join(orders.select(F.col("dish_id").alias("a"), F.col("n").alias("n_a")), "a")
            .join(orders.select(F.col("dish_id").alias("b"), F.col("n").alias("n_b")), "b")
            .select(F.col("a").alias("dish_a"), F.col("b").alias("dish_b"), "orders_together",
                    (F.col("orders_together") / F.col("n_a")).alias("share_a"), (F.col("orders_together") / F.col("n_b")).alias("share_b"),
                    (F.col("orders_together").cast("double") * total / (F.col("n_a").cast("double") * F.col("n_b"))).alias("lift")))


DISHES_BOUGHT_TOGETHER_SQL = """
WITH item AS (
  SELECT DISTINCT l.order_id, l.dish_id FROM orders_composition l
  JOIN delivery_orders o ON o.id = l.order_id JOIN dishes d ON d.id = l.dish_id),
dish AS (SELECT dish_id, COUNT(*) AS n FROM item GROUP BY dish_id),
pair AS (
  SELECT a.dish_id AS dish_a, b.dish_id AS dish_b, COUNT(*) AS orders_together
  FROM item a JOIN item b ON a.order_id = b.order_id AND a.dish_id < b.dish_id GROUP BY 1, 2)
SELECT dish_a, dish_b, orders_together, orders_together / a.n AS share_a, orders_together / b.n AS share_b,
       CAST(orders_together AS DOUBLE) * (SELECT COUNT(DISTINCT order_id) FROM item) / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM pair JOIN dish a ON a.dish_id = dish_a JOIN dish b ON b.dish_id = dish_b
"""
