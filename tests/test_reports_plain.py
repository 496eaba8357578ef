"""Reports against rows worked out in plain Python from the same tables."""

import os
from collections import Counter, defaultdict
from datetime import datetime
from fractions import Fraction
from statistics import mean

import pytest

from mealgrid.plans import menu, orders, suppliers
from mealgrid.sources.tables import Tables


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "odd"])
def feed(request, spark, data_dir):
    path = os.path.join(data_dir, request.param)
    tables = Tables(spark, path)
    names = ("users", "user_addresses", "user_cards", "delivery_orders", "payments", "suppliers", "dishes", "commodities",
             "couriers", "categories", "categories_to_targets")
    rows = {n: tables[n].drop("image").collect() for n in names}
    rows["lines"] = list({r.id: r for r in tables.lines_stored.collect()}.values())
    return path, rows


def first_column(df):
    return sorted(r[0] for r in df.collect())


def test_busiest_supplier(spark, feed):
    path, t = feed
    seller = {d.id: d.supplier_id for d in t["dishes"]}
    lines = Counter(seller[r.dish_id] for r in t["lines"] if r.dish_id in seller)
    best = min(lines, key=lambda s: (-lines[s], s))
    assert first_column(suppliers.busiest_supplier(spark, path)) == [best]


def test_high_rated_menus(spark, feed):
    path, t = feed
    ratings = defaultdict(list)
    for d in t["dishes"]:
        ratings[d.supplier_id].append(d.rating)
    expected = sorted(s for s, r in ratings.items() if mean(r) > 2 and len(r) > 3)
    assert first_column(suppliers.high_rated_menus(spark, path, rating=2, dishes=3)) == expected


def by_id(df, *columns):
    return sorted((r.id, *(r[c] for c in columns)) for r in df.collect())


def test_suppliers_of_commodity(spark, feed):
    path, t = feed
    name = Counter(c.name for c in t["commodities"]).most_common(1)[0][0]
    sellers = {c.supplier_id for c in t["commodities"] if c.name == name}
    assert sellers and by_id(suppliers.suppliers_of_commodity(spark, path, name)) == sorted((s.id,) for s in t["suppliers"] if s.id in sellers)


def test_failed_card_payments(spark, feed):
    path, t = feed
    cards, failed = {c.id: c for c in t["user_cards"]}, {p.id: p for p in t["payments"] if p.status == "failed" and p.card_id is not None}
    expected = sorted((p.card_id, cards[p.card_id].user_id, cards[p.card_id].number, str(p.timestamp), "failed", o.id)
                      for o in t["delivery_orders"] if (p := failed.get(o.payment_id)) and p.card_id in cards)
    got = orders.failed_card_payments(spark, path).collect()
    assert expected and sorted((r.id, r.user_id, r.number, str(r.payment_time), r.payment_status, r.order_id) for r in got) == expected


def lines_by_category(t):
    lines, dishes = Counter(r.dish_id for r in t["lines"]), {d.id for d in t["dishes"]}
    counts = Counter()
    for link in t["categories_to_targets"]:
        if link.dish_id in dishes:
            counts[link.category_id] += lines[link.dish_id]
    return counts


def test_top_category(spark, feed):
    path, t = feed
    names, counts = {c.id: c.name for c in t["categories"]}, lines_by_category(t)
    best = sorted(((-n, c) for c, n in counts.items() if n and c in names))[:3]
    got = menu.top_category(spark, path, k=3).collect()
    assert [(r.id, r.name, r.dishes_ordered) for r in got] == [(c, names[c], -n) for n, c in best]


def test_supplier_price_spread(spark, feed):
    path, t = feed
    costs, known = defaultdict(list), {s.id for s in t["suppliers"]}
    for d in t["dishes"]:
        costs[d.supplier_id].append(d.cost)
    got = suppliers.supplier_price_spread(spark, path)
    assert by_id(got, "price_difference", "max_price", "min_price") == sorted(
        (s, max(c) - min(c), max(c), min(c)) for s, c in costs.items() if s in known)
    spread = [r.price_difference for r in got.collect()]
    assert spread == sorted(spread, reverse=True)


def test_stale_dishes(spark, feed):
    """A null among the recent lines' dishes leaves nothing; without one, recent dishes go."""
    path, t = feed
    time = {o.id: o.timestamp for o in t["delivery_orders"]}
    for supplier in {d.supplier_id for d in t["dishes"][:20]}:
        listed = {r.dish_id for r in t["lines"] if (time.get(r.order_id) or datetime.min) >= datetime(2024, 12, 24)}
        mine = {d.id for d in t["dishes"] if d.supplier_id == supplier}
        assert set(first_column(menu.stale_dishes(spark, path, supplier_id=supplier))) == (set() if None in listed else mine - listed)
        assert set(first_column(menu.stale_dishes_intended(spark, path, supplier_id=supplier))) == mine - listed


def test_premium_categories(spark, feed):
    path, t = feed
    cost, linked = {d.id: d.cost for d in t["dishes"]}, defaultdict(list)
    for link in t["categories_to_targets"]:
        if link.dish_id in cost:
            linked[link.category_id].append(link.dish_id)
    usual = Fraction(sum(cost.values()), len(cost))
    expected = [(c, len(set(d)), sum(cost[i] for i in d) / len(d)) for c, d in linked.items()
                if len(set(d)) > 3 and Fraction(sum(cost[i] for i in d), len(d)) > usual]
    got = by_id(menu.premium_categories(spark, path, more_than=3), "dish_count", "avg_category_cost")
    assert [(*r[:2], round(r[2], 6)) for r in got] == [(*r[:2], round(r[2], 6)) for r in sorted(expected)]


def test_suppliers_against_the_average_dish(spark, feed):
    path, t = feed
    costs, ratings = defaultdict(list), defaultdict(list)
    for d in t["dishes"]:
        costs[d.supplier_id].append(d.cost)
        ratings[d.supplier_id].append(d.rating)
    cost, rating = (Fraction(sum(sum(v) for v in m.values())) / len(t["dishes"]) for m in (costs, ratings))
    assert by_id(suppliers.premium_suppliers(spark, path)) == sorted((s.id,) for s in t["suppliers"] if all(c > cost for c in costs[s.id]))
    expected = sorted((s.id, float(sum(r) / len(r))) for s in t["suppliers"] if (r := ratings[s.id]) and Fraction(sum(r)) / len(r) > rating)
    got = by_id(suppliers.above_average_suppliers(spark, path), "supplier_avg_rating")
    assert [s for s, _ in got] == [s for s, _ in expected] and [r for _, r in got] == pytest.approx([r for _, r in expected])


def test_courier_workload(spark, feed):
    path, t = feed
    known = {c.id for c in t["couriers"]}
    counts = Counter(o.courier_id for o in t["delivery_orders"] if o.timestamp and (o.timestamp.year, o.timestamp.month) == (2024, 3))
    assert by_id(orders.courier_workload(spark, path), "total_orders") == sorted((c, n) for c, n in counts.items() if c in known)
