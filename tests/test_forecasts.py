"""Forecasts and segments are held against what really came, and against simple rules."""

import datetime as dt
import os
import random
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from mealgrid.plans.forecasts import forecast_demand, predict_churn
from mealgrid.plans.segments import MEASURES, segment_customers
from mealgrid.sources.tables import Tables
from tests.test_edge_cases import TS, bundle, dish, user

AS_OF = TS(2024, 12, 1)


def supplier_days(t):
    """Distinct orders per supplier and day, counted one by one."""
    owner = {("d", r.id): r.supplier_id for r in t.dishes.collect()} | {("c", r.id): r.supplier_id for r in t.commodities.collect()}
    day = {r.id: r.timestamp.date() for r in t.orders.collect() if r.timestamp}
    sold = {(owner[item], r.order_id) for r in t.lines_stored.collect() for item in (("d", r.dish_id), ("c", r.commodity_id))
            if item in owner and r.order_id in day}
    return Counter((s, day[o]) for s, o in sold)


def test_demand_beats_last_week(spark, data_dir):
    t = Tables(spark, os.path.join(data_dir, "sf0.01"))
    real, got = supplier_days(t), forecast_demand(spark, t).collect()
    assert len(got) == len({(r.supplier_id, r.day) for r in got}) == 28 * t.suppliers.count()
    own = naive = 0
    for r in got:
        last_week = r.day - dt.timedelta(days=7 * ((r.day - AS_OF.date()).days // 7 + 1))
        came = real[r.supplier_id, r.day]
        own += (came - r.expected_orders) ** 2
        naive += (came - real[r.supplier_id, last_week]) ** 2
    assert min(r.expected_orders for r in got) >= 0 and own <= 0.8 * naive + 0.1 * len(got)
    # Nothing from the day on has any influence.
    before = t.replace(delivery_orders=t.orders.where(F.col("timestamp") < F.lit(AS_OF)))
    assert {tuple(r) for r in forecast_demand(spark, before).collect()} == {tuple(r) for r in got}


def test_busy_weekday_shows(spark):
    """Supplier 1 sells most on Fridays, supplier 2 opened ten days ago, supplier 3 never sold anything."""
    orders, lines = [], []
    for back in range(1, 80):
        day = AS_OF - dt.timedelta(days=back)
        for who, count in ((1, 3 if day.weekday() == 4 else 1), (2, 4 if back <= 10 else 0)):
            for _ in range(count):
                orders.append({"id": len(orders), "user_id": 1, "timestamp": day})
                lines += [{"id": len(lines), "order_id": len(orders) - 1, "dish_id": who}] * 2
    t = bundle(spark, suppliers=[{"id": i} for i in (1, 2, 3)], dishes=[dish(1, 1), dish(2, 2)], delivery_orders=orders, orders_composition=lines)
    got = defaultdict(lambda: ([], []))
    for r in forecast_demand(spark, t).collect():
        got[r.supplier_id][r.day.weekday() == 4].append(r.expected_orders)
    assert min(got[1][True]) > max(got[1][False]) > 0
    assert 2 < min(got[2][False]) and max(got[2][False]) < 5
    assert set(got[3][True] + got[3][False]) == {0.0}


def ranked_right(scores, came):
    """Share of pairs of one who came and one who didn't in which the first scores higher; ties count half."""
    yes, no = ([s for u, s in scores.items() if (u in came) == side] for side in (True, False))
    no = np.sort(no)
    return np.mean([(np.searchsorted(no, s, "left") + np.searchsorted(no, s, "right")) / 2 / len(no) for s in yes])


def test_churn_compares_with_order_counts(spark, data_dir):
    t = Tables(spark, os.path.join(data_dir, "sf0.01"))
    got = {r.user_id: r.order_probability for r in predict_churn(spark, t).collect()}
    orders = [r for r in t.orders.collect() if r.timestamp]
    counts = Counter(r.user_id for r in orders if r.timestamp < AS_OF)
    came = {r.user_id for r in orders if AS_OF <= r.timestamp < AS_OF + dt.timedelta(days=30)} & got.keys()
    assert got.keys() == {r.id for r in t.users.collect()} and all(0 <= p <= 1 for p in got.values())
    assert ranked_right(got, came) >= ranked_right({u: counts[u] for u in got}, came) - 0.03
    assert abs(np.mean(list(got.values())) - len(came) / len(got)) <= 0.1


def test_silent_users_score_low(spark):
    """Users order every week or so until they stop for good; the last one never ordered."""
    rng = random.Random(5)
    orders, last = [], {}
    for who in range(200):
        stops = rng.randrange(400)
        back = 300
        while back > max(stops, 0):
            orders.append({"id": len(orders), "user_id": who, "timestamp": AS_OF - dt.timedelta(days=back)})
            last[who] = back
            back -= rng.randint(3, 12)
    t = bundle(spark, users=[user(i) for i in range(201)], delivery_orders=orders)
    got = {r.user_id: r.order_probability for r in predict_churn(spark, t).collect()}
    silent, active = ([got[u] for u, back in last.items() if (back >= 60) == side] for side in (True, False))
    assert len(got) == 201 and np.mean(silent) <= np.mean(active) / 2


def test_churn_without_history(spark):
    users = [user(1), user(2)]
    assert {tuple(r) for r in predict_churn(spark, bundle(spark, users=users)).collect()} == {(1, 0.0), (2, 0.0)}
    one = bundle(spark, users=users, delivery_orders=[{"id": 1, "user_id": 1, "timestamp": AS_OF - dt.timedelta(days=1)}])
    assert all(0 <= r.order_probability <= 1 for r in predict_churn(spark, one).collect())
    assert predict_churn(spark, bundle(spark)).collect() == []


def least_cost(x, k, rng):
    best = np.inf
    for _ in range(30):
        centres = x[rng.choice(len(x), k, replace=False)]
        for _ in range(50):
            near = ((x[:, None] - centres) ** 2).sum(2).argmin(1)
            centres = np.array([x[near == i].mean(0) if (near == i).any() else centres[i] for i in range(k)])
        best = min(best, ((x[:, None] - centres) ** 2).sum(2).min(1).sum())
    return best


def test_segments_are_tight(spark, data_dir):
    for folder in ("sf0.01", "odd"):
        t = Tables(spark, os.path.join(data_dir, folder))
        got = segment_customers(spark, t).toPandas()
        counts, last = Counter(), {}
        for r in t.orders.collect():
            if r.user_id is not None and r.timestamp and r.timestamp < TS(2025, 1, 1):
                counts[r.user_id] += 1
                last[r.user_id] = max(last.get(r.user_id, r.timestamp), r.timestamp)
        assert dict(zip(got.user_id, got.order_count)) == counts
        assert dict(zip(got.user_id, got.days_since_order)) == {u: (TS(2025, 1, 1) - at).days for u, at in last.items()}
        x = np.log1p(got[list(MEASURES)].clip(lower=0).to_numpy(float))
        x /= x.std(0)
        segment = got.segment.to_numpy()
        centres = np.array([x[segment == i].mean(0) for i in range(1, 6)])
        distance = ((x[:, None] - centres) ** 2).sum(2)
        assert distance[np.arange(len(x)), segment - 1].sum() <= 1.1 * least_cost(x, 5, np.random.default_rng(1))
        assert (distance.argmin(1) + 1 != segment).mean() <= 0.01
        assert list(got.groupby("segment").total_spent.mean().sort_values(ascending=False).index) == [1, 2, 3, 4, 5]


def test_few_users_make_few_segments(spark):
    orders = [{"id": i, "user_id": i % 4, "timestamp": TS(2024, 5, 1)} for i in range(8)]
    lines = [{"id": i, "order_id": i, "dish_id": 1} for i in (0, 4)]
    got = segment_customers(spark, bundle(spark, delivery_orders=orders, orders_composition=lines, dishes=[dish(1, 1)])).collect()
    assert {(r.user_id, r.segment) for r in got} == {(0, 1), (1, 2), (2, 2), (3, 2)}
    assert segment_customers(spark, bundle(spark)).collect() == []
