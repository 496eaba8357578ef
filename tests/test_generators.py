"""Properties of the generated tables: ranges, shares, keys and repeatability."""

import json
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from mealgrid.functions.draws import luhn_valid
from mealgrid.operators import integrity
from mealgrid.schema import FEED_TABLES
from mealgrid.sources.catalog import builtin_templates
from mealgrid.sources.store import TableStore
from mealgrid.synth import generate as G
from tests.util import rows_of_spark

CFG = G.GenConfig(scale=40, seed=7)


@pytest.fixture(scope="module")
def dataset(spark):
    store = TableStore(spark, os.path.join(tempfile.mkdtemp(prefix="mealgrid-gen-"), "store"))
    counts = {r.table_name: r.row_count
              for r in G.generate_dataset(spark, store, CFG, reset=True).collect()}
    return store, counts


def test_sizes(dataset):
    _, counts = dataset
    assert counts["users"] == 50 * CFG.scale
    assert counts["couriers"] == CFG.scale
    assert counts["payments"] == counts["delivery_orders"] == 300 * CFG.scale
    assert counts["suppliers"] == max(5, CFG.scale // 10)
    assert counts["discounts"] == max(5, CFG.scale // 2)
    assert counts["categories"] == 12


def test_keys_rules_and_links_hold(spark, dataset):
    store, _ = dataset
    t = store.tables()
    assert integrity.check_columns(spark, t).count() == 0
    assert integrity.check_unique(spark, t).count() == 0
    assert integrity.check_foreign_keys(spark, t, tuple(FEED_TABLES)).count() == 0


def test_dense_ids(dataset):
    store, counts = dataset
    for name, n in counts.items():
        got = store.read(name).agg(F.min("id"), F.max("id"), F.countDistinct("id")).first()
        if n:
            assert tuple(got) == (1, n, n), name


def test_users(dataset):
    store, _ = dataset
    for r in store.read("users").collect():
        assert str(r.id) in r.email and len(r.password_hash) == 64
        assert all(c in "0123456789abcdef" for c in r.password_hash)
        assert None not in tuple(r)


def test_cards_pass_luhn_and_brand(dataset):
    store, counts = dataset
    cards = store.read("user_cards").collect()
    for r in cards:
        assert len(r.number) == 16 and luhn_valid(r.number)
        assert r.number[0] == "4" or r.number[:2] in {"51", "52", "53", "54", "55"}
    per_user = Counter(r.user_id for r in cards)
    assert set(per_user.values()) <= {1, 2, 3, 4} and len(per_user) == counts["users"]


def test_addresses_per_user(dataset):
    store, counts = dataset
    per_user = Counter(r.user_id for r in store.read("user_addresses").collect())
    assert set(per_user.values()) <= set(range(1, 10)) and len(per_user) == counts["users"]


def test_payment_methods_and_failures(dataset):
    store, counts = dataset
    pays = store.read("payments").collect()
    n = len(pays)
    methods = Counter(r.method for r in pays)
    assert abs(methods["cash"] / n - 1 / 7) < 0.02 and abs(methods["online"] / n - 5 / 7) < 0.02
    assert all((r.card_id is not None) == (r.method == "online") for r in pays)
    online = [r for r in pays if r.method == "online"]
    failed = sum(r.status == "failed" for r in online) / len(online)
    assert 0.035 < failed < 0.065
    assert all(r.status == "successful" for r in pays if r.method != "online")
    lo, hi = min(r.timestamp for r in pays), max(r.timestamp for r in pays)
    assert (hi - lo).days <= 365 and hi.year == 2024


def test_orders_one_per_payment(dataset):
    store, _ = dataset
    orders = store.read("delivery_orders").collect()
    assert len({r.payment_id for r in orders}) == len(orders)
    status = Counter(r.status for r in orders)
    assert abs(status["delivered"] / len(orders) - 0.97) < 0.02
    assert all(r.discount_id is None for r in orders)


def test_suppliers_hours(dataset):
    store, _ = dataset
    for r in store.read("suppliers").collect():
        assert 0 <= r.work_time_start <= 27000 and r.work_time_start % 1800 == 0
        assert 43200 <= r.work_time_end <= 70200 and r.work_time_end % 1800 == 0


def test_menus_follow_cohorts(spark, dataset):
    store, _ = dataset
    cohorts = {r.id: r.cohort for r in G.assign_cohorts(store.read("suppliers"), CFG.seed).collect()}
    for name, allowed in (("dishes", {0, 1}), ("commodities", {0, 2})):
        rows = store.read(name).collect()
        per = Counter(r.supplier_id for r in rows)
        assert all(cohorts[s] in allowed for s in per)
        assert all(3 <= c <= 9 for c in per.values())
        names = Counter((r.supplier_id, r.name) for r in rows)
        assert max(names.values()) == 1
        assert all(100 <= r.cost <= 9990 and r.cost % 10 == 0 for r in rows)


def test_order_lines(dataset):
    store, counts = dataset
    lines = store.read("orders_composition").collect()
    assert all((r.dish_id is None) != (r.commodity_id is None) for r in lines)
    per = Counter(r.order_id for r in lines)
    assert set(per.values()) <= set(range(1, 10)) and len(per) == counts["delivery_orders"]


def test_category_links(dataset):
    store, counts = dataset
    links = store.read("categories_to_targets").collect()
    items = counts["dishes"] + counts["commodities"]
    assert 0.6 < len(links) / items < 0.95
    keys = Counter((r.dish_id, r.commodity_id) for r in links)
    assert max(keys.values()) == 1


def test_discounts_and_links(dataset):
    store, _ = dataset
    for r in store.read("discounts").collect():
        terms = json.loads(r.terms)
        expected = {"percentage": {"percentage"}, "const": {"value"},
                    "extra_for_free": {"must_by", "get_for_free"}}[r.type]
        assert set(terms) == expected
    links = store.read("discount_to_targets").collect()
    assert all((r.dish_id is None) != (r.commodity_id is None) for r in links)
    pairs = Counter((r.discount_id, r.dish_id, r.commodity_id) for r in links)
    assert max(pairs.values()) == 1
    assert len({r.discount_id for r in links}) == store.read("discounts").count()


def test_same_rows_at_any_partitioning(spark):
    small = G.GenConfig(scale=4, seed=3)
    users = G.generate_users(spark, small)
    a = rows_of_spark(G.generate_user_cards(users, small))
    b = rows_of_spark(G.generate_user_cards(users.repartition(7), small))
    assert sorted(a) == sorted(b)
    fk_a = rows_of_spark(G.sample_foreign_key(users.select("id"), users, 3, "x"))
    fk_b = rows_of_spark(G.sample_foreign_key(users.repartition(5).select("id"),
                                              users.repartition(3), 3, "x"))
    assert sorted(fk_a) == sorted(fk_b)


def test_sample_foreign_key_uniform(spark):
    child = spark.range(0, 20000)
    parent = spark.range(100, 110)
    counts = Counter(r.parent_id for r in G.sample_foreign_key(child, parent, 1, "u").collect())
    assert set(counts) == set(range(100, 110))
    assert all(abs(c - 2000) < 200 for c in counts.values())


def test_sample_distinct_per_group_caps_at_pool(spark):
    groups = spark.range(1, 30)
    for pool_size, k in ((3, 5), (10, 5), (1, 2)):
        pool = spark.range(0, pool_size)
        rows = G.sample_distinct_per_group(groups, pool, k, 1, "s").collect()
        per = Counter(r.group_id for r in rows)
        assert set(per.values()) == {min(k, pool_size)} and len(per) == 29
        assert len({(r.group_id, r.pool_id) for r in rows}) == len(rows)


def test_categories_are_distinct_groups(spark):
    cats = rows_of_spark(G.generate_categories(spark, builtin_templates(spark)))
    names = [r[1] for r in cats]
    assert len(names) == len(set(names)) == 12


def test_second_run_continues_ids_and_adds_rows(spark):
    small = G.GenConfig(scale=2, seed=5)
    store = TableStore(spark, os.path.join(tempfile.mkdtemp(prefix="mealgrid-gen2-"), "store"))
    first = {r.table_name: r.row_count
             for r in G.generate_dataset(spark, store, small, reset=True).collect()}
    again = TableStore(spark, store.root)
    second = {r.table_name: r.row_count
              for r in G.generate_dataset(spark, again, small).collect()}
    assert second["users"] == 2 * first["users"]
    t = TableStore(spark, store.root).tables()
    assert integrity.check_unique(spark, t).count() == 0
    assert integrity.check_foreign_keys(spark, t, tuple(FEED_TABLES)).count() == 0
    ids = sorted(r.id for r in t.users.collect())
    assert ids == list(range(1, 2 * first["users"] + 1))
    # Cards of the second run belong to users of the second run only.
    new_users = first["users"]
    cards = TableStore(spark, store.root).read("user_cards").where(F.col("id") > first["user_cards"])
    assert cards.where(F.col("user_id") <= new_users).count() == 0
    reset = TableStore(spark, store.root)
    G.generate_dataset(spark, reset, small, reset=True).collect()
    after = TableStore(spark, store.root).read("users").agg(F.min("id"), F.count("*")).first()
    assert tuple(after) == (2 * first["users"] + 1, first["users"])


def test_lines_name_items_of_the_table_that_has_any(spark):
    cfg = G.GenConfig(scale=1, seed=3)
    orders, items, none = spark.range(1, 200), spark.range(5, 9), spark.range(0)
    for dishes, goods, column in ((items, none, "dish_id"), (none, items, "commodity_id")):
        rows = G.generate_order_lines(orders, dishes, goods, cfg).collect()
        assert len({r.order_id for r in rows}) == 199 and {r[column] for r in rows} == {5, 6, 7, 8}
        assert all((r.dish_id is None) != (r.commodity_id is None) for r in rows)
    assert G.generate_order_lines(orders, none, none, cfg).count() == 0
