"""The order fact table across runs, and masked copies of tables."""

import hashlib
import hmac
import os

import pytest
from pyspark.sql import functions as F

from mealgrid.operators.facts import BUILD_ORDER_FACTS_SQL, build_order_facts
from mealgrid.operators.masking import PERSONAL, publish_masked_tables, token
from mealgrid.session import new_run_dir
from mealgrid.sources.store import list_dir
from mealgrid.sources.tables import Tables
from tests.test_edge_cases import TS, bundle, dish
from tests.util import assert_same, duck, rows_of_duck, rows_of_spark


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_facts_match_sql_in_every_run(spark, data_dir, folder):
    path, root = os.path.join(data_dir, folder), new_run_dir(spark, "facts-test")
    want = rows_of_duck(duck(path), BUILD_ORDER_FACTS_SQL)
    for months in (None, None, ["2024-05", "undated"]):
        got = build_order_facts(spark, path, root, months)
        assert_same(rows_of_spark(got), want)
    assert got.columns == [d[0] for d in duck(path).execute(BUILD_ORDER_FACTS_SQL).description]


def test_a_run_replaces_its_own_months(spark):
    root = new_run_dir(spark, "facts-test")

    def build(orders, months=None):
        t = bundle(spark, dishes=[dish(1, 1)], delivery_orders=[{"id": i, "timestamp": ts, "status": s} for i, ts, s in orders],
                   orders_composition=[{"id": 1, "order_id": 1, "dish_id": 1}])
        return sorted((r.id, r.status, r.order_total) for r in build_order_facts(spark, t, root, months).collect())

    may, june = TS(2024, 5, 9), TS(2024, 6, 1)
    assert build([(1, may, "a"), (2, june, "a"), (3, None, "a")]) == [(1, "a", 100), (2, "a", 0), (3, "a", 0)]
    changed = [(1, may, "b"), (2, june, "b"), (3, None, "b")]
    assert build(changed, ["2024-06"]) == [(1, "a", 100), (2, "b", 0), (3, "a", 0)]
    # The order of May moves to June, which leaves May without any.
    assert build([(1, june, "c"), (2, june, "c")], ["2024-05", "2024-06"]) == [(1, "c", 100), (2, "c", 0), (3, "a", 0)]
    assert build([(1, june, "d")]) == [(1, "d", 100)]
    # Without undated orders all months look like dates.
    root = new_run_dir(spark, "facts-test")
    assert build([(1, may, "a"), (2, june, "a")]) == [(1, "a", 100), (2, "a", 0)]
    assert build([(1, june, "b"), (2, june, "b")]) == [(1, "b", 100), (2, "b", 0)]
    assert sorted(p.rsplit("/", 1)[1] for p in list_dir(spark, root) if "month=" in p) == ["month=2024-05", "month=2024-06"]


def test_tokens_are_keyed_hashes(spark):
    # Made-up values; equal-looking ones differ in case, spaces or Unicode form.
    values = ["", "a", "A", "a ", "é", "é", "Main St. 5", "x" * 5000, None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    for key in ("made-up key", "ключ" * 40):
        got = {r.v: r.t for r in df.select("v", token("v", key).alias("t")).collect()}
        assert got == {v: None if v is None else hmac.new(key.encode(), v.encode(), hashlib.sha256).hexdigest() for v in values}


def test_masked_copies(spark, data_dir):
    path, root = os.path.join(data_dir, "odd"), new_run_dir(spark, "masked-test")
    t, key = Tables(spark, path), "made-up key"
    got = publish_masked_tables(spark, path, key, root)
    want = {(name, r["id"], c): None if r[c] is None else hmac.new(key.encode(), r[c].encode(), hashlib.sha256).hexdigest()
            for name, columns in PERSONAL.items() for r in t[name].collect() for c in columns}
    rows = got.collect()
    assert len(rows) == len(want) and {(r.table_name, r.row_id, r.column_name): r.token for r in rows} == want
    users = spark.read.parquet(f"{root}/users.parquet")
    assert users.columns == ["id", "name", "surname", "email", "phone"]
    kept = [c for c in t.orders.columns if c != "target_address"]
    assert spark.read.parquet(f"{root}/delivery_orders.parquet").select(kept).exceptAll(t.orders.select(kept)).count() == 0
    # Orders meet saved addresses by token as they do by text.
    orders, saved = (spark.read.parquet(f"{root}/{n}.parquet") for n in ("delivery_orders", "user_addresses"))
    match = lambda o, a: o.join(a.select(F.col("address").alias("target_address")).distinct(), "target_address").count()
    assert match(orders, saved) == match(t.orders, t.user_addresses) > 0


def test_masking_needs_a_key(spark, data_dir):
    with pytest.raises(ValueError):
        publish_masked_tables(spark, os.path.join(data_dir, "sf0.001"), "")
