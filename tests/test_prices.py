"""Lines at the prices of their time, against a search through each item's price list."""

import datetime as dt
import random

from pyspark.sql import functions as F

from mealgrid.operators.asof import as_of
from mealgrid.plans.prices import price_order_lines
from mealgrid.sources.tables import Tables

DAY = dt.datetime(2024, 1, 1)


def in_force(history, key, at):
    """The price of ``key`` at ``at``, found by looking at all of its prices."""
    mine = sorted((since, price) for k, since, price in history if k == key and since is not None and price is not None)
    if not mine or key is None:
        return None
    if at is None:
        return mine[-1][1]
    return max([(s, p) for s, p in mine if s <= at] or [(mine[0][0], max(p for s, p in mine if s == mine[0][0]))])[1]


def test_as_of_matches_search(spark):
    rng = random.Random(4)
    moments = [DAY + dt.timedelta(days=rng.randrange(900), hours=rng.choice([0, 0, 7])) for _ in range(60)]
    history = [(rng.randrange(12), rng.choice(moments), rng.randrange(100)) for _ in range(90)]
    history += [(3, None, 5), (3, moments[0], None), (None, moments[1], 7)]
    # Rows at the very moment of a change, just before, long before all and after all; key 1 is hot, 50 has no price.
    times = moments + [m - dt.timedelta(microseconds=1) for m in moments] + [dt.datetime(1999, 5, 5), dt.datetime(2050, 1, 1), None]
    rows = [(i, rng.choice([1] * 12 + list(range(12)) + [50, None]), rng.choice(times)) for i in range(800)]
    got = as_of(spark.createDataFrame(rows, "id long, item long, at timestamp_ntz"),
                spark.createDataFrame(history, "item long, since timestamp_ntz, price long"), "item", "at", "since", "price")
    assert got.columns == ["id", "item", "at", "price"]
    found = {r.id: r.price for r in got.collect()}
    assert found == {i: in_force(history, item, at) for i, item, at in rows}


def test_no_history(spark):
    rows = spark.createDataFrame([(1, DAY)], "item long, at timestamp_ntz")
    nothing = spark.createDataFrame([], "item long, since timestamp_ntz, price long")
    assert [tuple(r) for r in as_of(rows, nothing, "item", "at", "since", "price").collect()] == [(1, DAY, None)]


def test_lines_meet_the_price_of_their_kind(spark):
    t = Tables.of_frames(
        spark,
        orders_composition=spark.createDataFrame([(1, 1, 7, None), (1, 1, 7, None), (2, 1, None, 7), (3, 2, 7, 7), (4, 9, 7, None),
                                                  (5, 1, 8, None), (6, 1, None, None)],
                                                 "id long, order_id long, dish_id long, commodity_id long"),
        delivery_orders=spark.createDataFrame([(1, DAY), (2, None)], "id long, timestamp timestamp_ntz").select(
            "id", F.lit(None).alias("user_id"), "timestamp", *[F.lit(None).alias(c) for c in (
                "source_address", "target_address", "courier_id", "status", "payment_id", "discount_id")]),
        **{name: spark.createDataFrame([(7,)], "id long").select("id", *[F.lit(None).alias(c) for c in columns]) for name, columns in {
            "dishes": ("supplier_id", "name", "cost", "image", "ingredients", "weight", "calories", "allergens", "rating"),
            "commodities": ("supplier_id", "name", "cost", "image", "ingredients", "weight", "rating")}.items()})
    later = DAY + dt.timedelta(days=1)
    # Dish 8 has a price but isn't on the menu.
    prices = spark.createDataFrame([("dish", 7, DAY, 10), ("dish", 7, later, 11), ("commodity", 7, later, 200), ("dish", 8, DAY, 5)],
                                   "kind string, item_id long, since timestamp_ntz, price long")
    got = {r.id: tuple(r)[1:] for r in price_order_lines(spark, t, prices).collect()}
    assert got == {1: (1, DAY, 10, None, 10), 2: (1, DAY, None, 200, 200), 3: (2, None, 11, 200, 211), 4: (9, None, 11, None, 11),
                   5: (1, DAY, None, None, 0), 6: (1, DAY, None, None, 0)}
