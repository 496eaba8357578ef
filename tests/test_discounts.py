"""Discounted orders, against units priced one by one."""

import random
from collections import Counter

from mealgrid.plans.discounts import apply_discounts, read_terms
from mealgrid.session import new_run_dir
from tests.test_edge_cases import bundle, commodity, dish

# Made-up promotions, some with terms that can't be used.
TERMS = {1: '{"percentage": 12.5}', 2: '{"value": 300}', 3: '{"must_by": 2, "get_for_free": 1}', 4: '{"percentage" and no more', 5: None,
         6: '{"percentage": 10, "value": 5}', 7: '{}', 8: '{"must_by": 2}', 9: '{"percentage": 101}', 10: '{"value": -1}', 11: '[1]',
         12: '{"percentage": "ten"}', 13: '{"must_by": 0, "get_for_free": 2}', 14: '{"percentage": 50}', 15: '{"value": 0.5, "note": "x"}', 16: ""}
USABLE = {1, 2, 3, 13, 14, 15}


def discount_of(number, units):
    """``units``: cost of every covered unit."""
    total = sum(units)
    if number == 1:
        return total * 0.125
    if number in (2, 15):
        return min(total, 300 if number == 2 else 0.5)
    if number in (3, 13):
        bought, free = (2, 1) if number == 3 else (0, 2)
        return sum(sorted(units)[:len(units) // (bought + free) * free])
    return 0


def tables(spark, orders=120):
    rng = random.Random(8)
    numbers = [*TERMS, None, 99]
    lines = [{"id": i, "order_id": rng.randrange(orders + 2), "dish_id": rng.choice([None, 1, 2, 3, 3, 3, 77]),
              "commodity_id": rng.choice([None, None, None, 1, 2])} for i in range(900)]
    lines += [{"id": 900 + i, "order_id": 2, "dish_id": i % 3 + 1} for i in range(3000)]
    return dict(
        dishes=[dish(1, 1, 100), dish(2, 1, 250), dish(3, 1, 40)], commodities=[commodity(1, 1, 30), commodity(2, 1, 999)],
        discounts=[{"id": i, "name": "x", "description": "x", "type": "x", "terms": terms, "active": i != 14 if i != 7 else None} for i, terms in TERMS.items()],
        discount_to_targets=[{"id": 100 * i + k, "discount_id": i, **item} for i in TERMS for k, item in enumerate(
            [{"dish_id": 1}, {"dish_id": 3}, {"dish_id": 3}, {"commodity_id": 2}, {"dish_id": 77}, {}])],
        delivery_orders=[{"id": i, "discount_id": numbers[i % len(numbers)]} for i in range(orders)],
        orders_composition=lines + lines[:300])


def test_matches_pricing_by_unit(spark):
    made = tables(spark)
    folder = new_run_dir(spark, "discounts-test")
    got = {r.id: r for r in apply_discounts(spark, bundle(spark, **made), folder).collect()}
    assert len(got) == len(made["delivery_orders"])
    costs = {("dish_id", d["id"]): d["cost"] for d in made["dishes"]} | {("commodity_id", c["id"]): c["cost"] for c in made["commodities"]}
    covered = {("dish_id", 1), ("dish_id", 3), ("commodity_id", 2)}
    units = {}
    for line in {r["id"]: r for r in made["orders_composition"]}.values():
        units.setdefault(line["order_id"], []).extend(k for k in (("dish_id", line.get("dish_id")), ("commodity_id", line.get("commodity_id"))) if k in costs)
    seen = Counter()
    for order in made["delivery_orders"]:
        mine, number = units.get(order["id"], []), order["discount_id"]
        total, discount = sum(costs[u] for u in mine), discount_of(number, [costs[u] for u in mine if u in covered])
        row = got[order["id"]]
        assert (row.discount_id, row.total) == (number, total)
        assert abs(row.discount - discount) < 1e-9 and abs(row.to_pay - (total - discount)) < 1e-9
        seen[number] += discount > 0
    assert all(seen[number] for number in USABLE - {14})
    assert {r.id for r in spark.read.parquet(folder).collect()} == TERMS.keys() - USABLE


def test_problems_are_named(spark):
    t = bundle(spark, discounts=tables(spark)["discounts"])
    problems = {r.id: r.problem for r in read_terms(t["discounts"]).collect()}
    assert {i for i, p in problems.items() if p is None} == USABLE
    assert problems[4] == "not JSON" and problems[5] == "no terms" and problems[9] == "percentage not from 0 to 100"


def test_no_discounts(spark):
    t = bundle(spark, delivery_orders=[{"id": 1, "discount_id": 3}])
    assert [tuple(r) for r in apply_discounts(spark, t).collect()] == [(1, 3, 0, 0.0, 0.0)]
