"""Recommendations are no worse than bestsellers, and follow the taste of those who show any."""

import os
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from mealgrid.plans.recommend import basket_pairs, recommend_dishes, most_voted
from mealgrid.sources.tables import Tables
from tests.test_edge_cases import TS, bundle, dish, user


def test_hits_compare_with_bestsellers(spark, data_dir):
    t = Tables(spark, os.path.join(data_dir, "sf0.01"))
    got = recommend_dishes(spark, t).collect()
    menu, users = {r.id for r in t.dishes.collect()}, {r.id for r in t.users.collect()}
    ranks = defaultdict(list)
    for r in got:
        ranks[r.user_id].append(r.rank)
    assert ranks.keys() == users and all(sorted(v) == list(range(1, 11)) for v in ranks.values())
    pairs = {(r.user_id, r.dish_id) for r in got}
    assert len(pairs) == len(got) and {d for _, d in pairs} <= menu

    orders = {r.id: r for r in t.orders.collect()}
    sold, later = Counter(), set()
    for r in {r.id: r for r in t.lines.collect()}.values():
        order = orders.get(r.order_id)
        if order and order.timestamp and r.dish_id in menu:
            if order.timestamp < TS(2024, 12, 1):
                sold[r.dish_id] += 1
            else:
                later.add((order.user_id, r.dish_id))
    best = {d for d, _ in sold.most_common(10)}
    assert len(pairs & later) >= 0.8 * sum(u in users and d in best for u, d in later) > 0


def test_groups_get_their_own_dishes(spark):
    """Two made-up groups of unequal size order single dishes from separate menus; one user orders everything."""
    rng = random.Random(6)
    orders, lines = [], []

    def buy(who, what, day=TS(2024, 6, 1)):
        orders.append({"id": len(orders), "user_id": who, "timestamp": day})
        lines.append({"id": len(lines), "order_id": len(lines), "dish_id": what})
    for who in range(120):
        for _ in range(rng.randint(10, 14)):
            buy(who, rng.randrange(25) + (25 if who % 4 == 0 else 0))
    for i in range(2000):
        buy(500, i % 50)
    buy(501, 3, None)
    buy(501, 40, TS(2024, 12, 1))
    buy(None, 49)
    t = bundle(spark, users=[user(i) for i in range(120)] + [user(500), user(501)], dishes=[dish(i, 1) for i in range(50)],
               delivery_orders=orders, orders_composition=lines + lines[:50])
    got = recommend_dishes(spark, t).collect()
    own = [(r.dish_id >= 25) == (r.user_id % 4 == 0) for r in got if r.user_id < 120]
    assert len(own) == 1200 and sum(own) >= 0.8 * len(own)
    # Orders without a time, or from the day on, teach nothing: this user gets bestsellers.
    assert len([r for r in got if r.user_id == 501]) == 10


def test_small_menu_and_no_orders(spark):
    t = bundle(spark, users=[user(1), user(2)], dishes=[dish(5, 1), dish(6, 1)])
    assert sorted(tuple(r) for r in recommend_dishes(spark, t).collect()) == [(1, 1, 5), (1, 2, 6), (2, 1, 5), (2, 2, 6)]
    assert recommend_dishes(spark, bundle(spark, users=[user(1)])).count() == 0


def test_pairs_of_large_baskets(spark):
    """Baskets around the block size, and one far above it, give each pair once."""
    sizes = {1: 1, 2: 2, 3: 7, 4: 8, 5: 9, 6: 50}
    items = [(b, i * 3) for b, n in sizes.items() for i in range(n)]
    pairs = basket_pairs(spark.createDataFrame(items, "basket long, item long"), "basket", "item", block=8)
    got = {(r.a, r.b): r.n for r in pairs.groupBy("a", "b").agg(F.count("*").alias("n")).collect()}
    assert got == Counter((i * 3, j * 3) for n in sizes.values() for j in range(n) for i in range(j))


def test_votes_are_counted_without_a_shuffle(spark):
    rng = random.Random(3)
    chances = {(d, t): rng.random() for d in range(20) for t in rng.sample(range(40), 6)}
    baskets = {u: {d: rng.randint(1, 5) for d in rng.sample(range(25), u % 6)} for u in range(60)}
    model = spark.createDataFrame([(d, t, c) for (d, t), c in chances.items()], "dish_id long, then long, chance double")
    frame = spark.createDataFrame([(u, list(b), list(b.values())) for u, b in baskets.items()],
                                  "user_id long, dishes array<long>, lines array<long>")
    got = most_voted(frame, model, 4, users_at_once=7)
    assert "Exchange" not in got._jdf.queryExecution().executedPlan().toString()
    for user, best in got.collect():
        votes = {}
        for (d, t), c in chances.items():
            if d in baskets[user]:
                votes[t] = votes.get(t, 0) + baskets[user][d] * c
        assert best == sorted(votes, key=lambda t: -votes[t])[:4]
