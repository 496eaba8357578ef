"""Loader, integrity, maintenance and streaming jobs."""

import datetime as dt
import os
import shutil
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from mealgrid.operators import integrity, maintenance
from mealgrid.schema import FEED_TABLES, SCHEMAS
from mealgrid.sources import catalog, layout, tables
from mealgrid.sources.store import TableStore
from mealgrid.sources.tables import SchemaMismatch, Tables
from mealgrid.streaming import monthly_counts, order_lines
from tests.test_edge_cases import bundle, user
from tests.util import assert_same, duck, rows_of_duck, rows_of_spark

FOLDERS = ["sf0.01", "odd"]


def scratch():
    return tempfile.mkdtemp(prefix="mealgrid-job-")


def land(df, folder, name):
    """Write ``df`` as one Parquet file called ``name`` in ``folder``."""
    out = os.path.join(scratch(), "out")
    df.coalesce(1).write.parquet(out)
    part = [f for f in os.listdir(out) if f.startswith("part-") and f.endswith(".parquet")][0]
    shutil.move(os.path.join(out, part), os.path.join(folder, name))


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job,sql", [
    (tables.load_tables, tables.LOAD_TABLES_SQL),
    (tables.scan_keys, tables.SCAN_KEYS_SQL),
    (integrity.check_columns, integrity.CHECK_COLUMNS_SQL),
    (integrity.check_unique, integrity.CHECK_UNIQUE_SQL),
    (integrity.check_foreign_keys, integrity.CHECK_FOREIGN_KEYS_SQL),
    (maintenance.delete_low_rated_couriers, maintenance.DELETE_SET_NULL_SQL),
    (order_lines.stream_ingest_order_lines, order_lines.STREAM_INGEST_ORDER_LINES_SQL),
    (monthly_counts.stream_monthly_order_counts, monthly_counts.STREAM_MONTHLY_ORDER_COUNTS_SQL),
], ids=lambda x: getattr(x, "__name__", "sql"))
def test_job_matches_sql(spark, data_dir, folder, job, sql):
    path = os.path.join(data_dir, folder)
    df = job(spark, path)
    con = duck(path)
    assert df.columns == [d[0] for d in con.execute(sql).description]
    assert_same(rows_of_spark(df), rows_of_duck(con, sql))


def test_load_rejects_type_change(spark, data_dir):
    folder = scratch()
    for name in FEED_TABLES:
        shutil.copyfile(os.path.join(data_dir, "sf0.001", f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    users = pq.read_table(os.path.join(folder, "users.parquet"))
    users = users.set_column(0, "id", pa.array([str(v) for v in users.column("id").to_pylist()]))
    pq.write_table(users, os.path.join(folder, "users.parquet"))
    with pytest.raises(SchemaMismatch):
        tables.load_tables(spark, folder).collect()


def test_integrity_finds_planted_violations(spark):
    # Made-up rows for the test: a 20-character card number, two equal emails,
    # two null emails, an orphan user_id and a null courier_id.
    t = bundle(spark,
               users=[dict(user(1), email="a@x"), dict(user(2), email="a@x"),
                      dict(user(3), email=None), dict(user(4), email=None)],
               user_cards=[{"id": 1, "user_id": 1, "number": "4" * 20}],
               delivery_orders=[{"id": 1, "user_id": 99, "courier_id": None}])
    cols = rows_of_spark(integrity.check_columns(spark, t))
    assert cols == [("user_cards", 1, "number", "too_long")]
    uniq = rows_of_spark(integrity.check_unique(spark, t))
    assert uniq == [("users", "email", "a@x", 2)]
    fks = rows_of_spark(integrity.check_foreign_keys(spark, t))
    assert fks == [("delivery_orders", "user_id", 1, 99)]


def test_assign_ids_dense_in_order(spark, data_dir):
    for folder in FOLDERS:
        t = Tables(spark, os.path.join(data_dir, folder))
        after = t.user_addresses.agg(F.max("id")).first()[0]
        got = maintenance.assign_ids(t.user_addresses.drop("id"), ["user_id", "address"], after)
        rows = sorted(rows_of_spark(got))
        src = [(r.user_id, r.address) for r in t.user_addresses.collect()]
        src.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or ""))
        assert [r[0] for r in rows] == list(range(after + 1, after + 1 + len(src)))
        assert [(r[1], r[2]) for r in rows] == src


def test_apply_defaults_fills_only_absent(spark):
    now = dt.datetime(2025, 1, 1)
    batch = spark.createDataFrame([(1, None, "A")], "id long, user_id long, status string")
    row = maintenance.apply_defaults(batch, "delivery_orders", now).collect()[0]
    assert row.timestamp == now and row.user_id is None and row.discount_id is None
    assert row.status == "A"


def test_bulk_append_all_or_nothing(spark, data_dir):
    store = TableStore(spark, os.path.join(scratch(), "store"))
    batch = Tables(spark, os.path.join(data_dir, "sf0.01")).orders
    out = maintenance.bulk_append(store, "delivery_orders", batch).collect()
    assert [(r.table_name, r.rows_appended) for r in out] == [("delivery_orders", 11000)]
    assert sorted(rows_of_spark(store.read("delivery_orders"))) == sorted(rows_of_spark(batch))
    with pytest.raises(maintenance.ValidationError):
        maintenance.bulk_append(store, "delivery_orders", batch.limit(5))
    assert store.read("delivery_orders").count() == 11000


def test_delete_cascade_clears_other_users_payment_card(spark):
    t = bundle(spark, users=[user(1), user(2)],
               user_addresses=[{"id": 1, "user_id": 1, "address": "a"}],
               user_cards=[{"id": 5, "user_id": 1, "number": "4111"}],
               payments=[{"id": 7, "method": "online", "card_id": 5, "status": "successful"}],
               delivery_orders=[{"id": 1, "user_id": 1}, {"id": 2, "user_id": 2, "payment_id": 7}],
               orders_composition=[{"id": 1, "order_id": 1}, {"id": 2, "order_id": 2}])
    store = TableStore(spark, os.path.join(scratch(), "store"))
    store.seed_from(t, FEED_TABLES)
    stats = {r.table_name: (r.rows_deleted, r.rows_nulled)
             for r in maintenance.delete_cascade(store, "users", F.col("id") == 1).collect()}
    assert stats["users"] == (1, 0) and stats["user_addresses"] == (1, 0)
    assert stats["user_cards"] == (1, 0) and stats["delivery_orders"] == (1, 0)
    assert stats["orders_composition"] == (1, 0) and stats["payments"] == (0, 1)
    after = store.tables()
    assert [r.card_id for r in after.payments.collect()] == [None]
    assert [r.id for r in after.orders.collect()] == [2]
    assert [r.id for r in after.lines_stored.collect()] == [2]


def test_delete_users_counts_match_sql(spark, data_dir):
    path = os.path.join(data_dir, "sf0.01")
    got = {r.table_name: (r.rows_deleted, r.rows_nulled)
           for r in maintenance.delete_users(spark, path).collect()}
    con = duck(path)
    q = lambda s: con.execute(s).fetchone()[0]
    orders = q("SELECT COUNT(*) FROM delivery_orders WHERE user_id = 1")
    lines = q("SELECT COUNT(*) FROM orders_composition WHERE order_id IN "
              "(SELECT id FROM delivery_orders WHERE user_id = 1)")
    nulled = q("SELECT COUNT(*) FROM payments WHERE card_id IN "
               "(SELECT id FROM user_cards WHERE user_id = 1)")
    assert got["delivery_orders"] == (orders, 0)
    assert got["orders_composition"] == (lines, 0)
    assert got["payments"] == (0, nulled)
    assert got["users"] == (1, 0)


def test_reset_keeps_marks_and_ids_continue(spark):
    store = TableStore(spark, os.path.join(scratch(), "store"))
    rows = spark.createDataFrame([(None, "a"), (None, "b"), (None, "c")],
                                 "user_id long, address string")
    first = maintenance.assign_ids(rows, ["address"], store.high_water_mark("user_addresses"))
    maintenance.bulk_append(store, "user_addresses",
                            first.withColumn("user_id", F.lit(1)).select("id", "user_id",
                                                                         "address"))
    out = {r.table_name: (r.row_count, r.high_water_mark)
           for r in maintenance.reset_store(store).collect()}
    assert out["user_addresses"] == (0, 3)
    again = TableStore(spark, store.root)
    nxt = maintenance.assign_ids(rows.limit(1), ["address"], again.high_water_mark("user_addresses"))
    assert [r.id for r in nxt.collect()] == [4]


def test_ingest_quarantines_and_cascades(spark):
    line = {"id": 1, "order_id": 1}
    t = bundle(spark,
               users=[dict(user(1), email="a@x"), dict(user(2), email="a@x"),
                      dict(user(3), name="n" * 300)],
               user_addresses=[{"id": 1, "user_id": 3, "address": "x"},
                               {"id": 2, "user_id": 1, "address": "y"}],
               delivery_orders=[{"id": 1, "user_id": 2}, {"id": 2, "user_id": 1}],
               orders_composition=[line, line, {"id": 2, "order_id": 2}])
    root = os.path.join(scratch(), "ingest")
    stats = {r.table_name: (r.rows_read, r.rows_collapsed, r.rows_quarantined, r.rows_loaded)
             for r in maintenance.ingest_tables(spark, t, root).collect()}
    assert stats["users"] == (3, 0, 2, 1)
    assert stats["user_addresses"] == (2, 0, 1, 1)
    assert stats["delivery_orders"] == (2, 0, 1, 1)
    assert stats["orders_composition"] == (3, 1, 1, 1)
    again = {r.table_name: (r.rows_read, r.rows_collapsed, r.rows_quarantined, r.rows_loaded)
             for r in maintenance.ingest_tables(spark, t, root).collect()}
    assert again == stats
    reasons = {(r.table_name, r.id): r.reason
               for r in maintenance.quarantine(spark, root).collect()}
    assert reasons[("users", 2)] == "duplicate_email"
    assert reasons[("users", 3)] == "too_long:name"
    assert reasons[("user_addresses", 1)] == "orphan:user_id"
    assert reasons[("orders_composition", 1)] == "orphan:order_id"
    loaded = TableStore(spark, root).tables()
    assert [r.id for r in loaded.users.collect()] == [1]


def test_second_feed_adds_to_the_first(spark):
    root = os.path.join(scratch(), "ingest")

    def load(feed, **tables):
        found = {r.table_name: (r.rows_read, r.rows_collapsed, r.rows_quarantined, r.rows_loaded)
                 for r in maintenance.ingest_tables(spark, bundle(spark, **tables), root, feed).collect()}
        stored = TableStore(spark, root).tables()
        return found, sorted(r.id for r in stored.users.collect()), sorted(r.id for r in stored.orders.collect())

    monday = dict(users=[dict(user(5), email="a@x")], delivery_orders=[{"id": 1, "user_id": 5}])
    assert load("monday", **monday)[1:] == ([5], [1])
    # User 5 and order 1 come again, user 2 takes a stored email, and order 4 belongs to that user.
    tuesday = dict(users=[dict(user(5), email="a@x"), dict(user(2), email="a@x"), user(6)],
                   delivery_orders=[{"id": 1, "user_id": 5}, {"id": 2, "user_id": 5}, {"id": 3, "user_id": 6}, {"id": 4, "user_id": 2}])
    for _ in range(2):
        counts, users, orders = load("tuesday", **tuesday)
        assert counts["users"] == (3, 1, 1, 1) and counts["delivery_orders"] == (4, 1, 1, 2)
        assert (users, orders) == ([5, 6], [1, 2, 3])
    assert {(r.table_name, r.id) for r in maintenance.quarantine(spark, root).collect()} == {("users", 2), ("delivery_orders", 4)}
    assert TableStore(spark, root).high_water_mark("users") == 6


def test_folders_are_told_apart_by_their_files(spark, data_dir):
    root = os.path.join(scratch(), "ingest")
    folder = scratch()
    for name in FEED_TABLES:
        shutil.copyfile(os.path.join(data_dir, "sf0.001", f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    maintenance.ingest_tables(spark, folder, root)
    couriers = TableStore(spark, root).read("couriers").count()
    more = pq.read_table(os.path.join(folder, "couriers.parquet")).slice(0, 1)
    pq.write_table(more.set_column(0, "id", pa.array([10 ** 9])), os.path.join(folder, "couriers.parquet"))
    for _ in range(2):
        maintenance.ingest_tables(spark, folder, root)
        assert TableStore(spark, root).read("couriers").count() == couriers + 1


def test_ingest_balances_on_dirty_tables(spark, data_dir):
    for r in maintenance.ingest_tables(spark, os.path.join(data_dir, "odd")).collect():
        assert r.rows_read == r.rows_loaded + r.rows_quarantined + r.rows_collapsed


def test_write_layout_round_trip(spark, data_dir):
    path = os.path.join(data_dir, "sf0.01")
    root = os.path.join(scratch(), "layout")
    back = layout.write_layout(spark, path, root)
    orders = Tables(spark, path).orders
    expected = orders.withColumn("order_month", F.to_date(F.trunc(F.to_date("timestamp"), "MM")))
    assert sorted(rows_of_spark(back), key=str) == sorted(rows_of_spark(expected), key=str)
    parts = os.listdir(os.path.join(root, "delivery_orders"))
    assert "order_month=2024-03-01" in parts and "order_month=__HIVE_DEFAULT_PARTITION__" in parts


def test_line_stream_restarts_without_loss_or_repeats(spark, data_dir):
    src = Tables(spark, os.path.join(data_dir, "sf0.01")).lines_stored
    landing, root = scratch(), scratch()
    first, second = src.where("order_id % 2 = 0"), src.where("order_id % 2 = 1")
    land(first, landing, "orders_composition-1.parquet")
    out = order_lines.stream_ingest_order_lines(spark, landing, root)
    assert out.count() == first.distinct().count()
    # The second file also replays lines of the first.
    again = second.unionByName(first.limit(100))
    land(again, landing, "orders_composition-2.parquet")
    out = order_lines.stream_ingest_order_lines(spark, landing, root)
    assert out.count() == src.distinct().count() == out.select("id").distinct().count()


def test_first_row_per_id_keeps_first_copy_in_order():
    # Made-up ids with repeats inside and across batches, and null ids.
    ids = [[5, 1, 5, None, 2], [1, 7, None, 7, 3], [], [2, 8]]
    batches = [pa.RecordBatch.from_pydict({"id": pa.array(b, pa.int64()),
                                           "pos": pa.array(range(len(b)), pa.int64())})
               for b in ids]
    got = [(row["id"], row["pos"]) for out in order_lines.first_row_per_id(iter(batches))
           for row in out.to_pylist()]
    seen, expected = set(), []
    for b in ids:
        for pos, key in enumerate(b):
            if key not in seen:
                seen.add(key)
                expected.append((key, pos))
    assert got == expected


def test_line_stream_collapses_hot_replays(spark, data_dir):
    src = Tables(spark, os.path.join(data_dir, "sf0.001")).lines_stored
    hot = src.limit(1)

    def copies(n):
        return hot.select(*src.columns, F.explode(F.sequence(F.lit(1), F.lit(n))).alias("copy"))

    landing, root = scratch(), scratch()
    land(src.unionByName(copies(20000).drop("copy")), landing, "orders_composition-1.parquet")
    land(copies(5000).drop("copy"), landing, "orders_composition-2.parquet")
    before = spark.conf.get(order_lines.STATE_STORE_CONF)
    out = order_lines.stream_ingest_order_lines(spark, landing, root)
    assert spark.conf.get(order_lines.STATE_STORE_CONF) == before
    assert sorted(rows_of_spark(out), key=str) == sorted(rows_of_spark(src.distinct()), key=str)
    offsets = os.path.join(root, "_checkpoint", "offsets")
    logged = "".join(open(os.path.join(offsets, f)).read() for f in os.listdir(offsets)
                     if not f.startswith("."))
    assert order_lines.ROCKSDB_STATE_STORE in logged


def test_monthly_count_stream_restart_same_totals(spark, data_dir):
    path = os.path.join(data_dir, "sf0.01")
    orders = Tables(spark, path).orders
    landing, root = scratch(), scratch()
    for i, part in enumerate(orders.randomSplit([0.5, 0.5], seed=1)):
        land(part, landing, f"delivery_orders-{i}.parquet")
        got = monthly_counts.stream_monthly_order_counts(spark, landing, root)
    sql = monthly_counts.STREAM_MONTHLY_ORDER_COUNTS_SQL
    assert_same(rows_of_spark(got), rows_of_duck(duck(path), sql))


def test_catalog_round_trip(spark, data_dir):
    path = os.path.join(data_dir, "sf0.01")
    t = Tables(spark, path)
    got = catalog.read_catalog_job(spark, path)
    dishes = got.where("kind = 'dish'").select(
        "name", F.array_join("ingredients", ", ").alias("ingredients"),
        F.array_join("allergens", ", ").alias("allergens"), "weight", "calories")
    expected = t.dishes.join(t.suppliers.select(F.col("id").alias("supplier_id")),
                             "supplier_id", "left_semi").select(
        "name", "ingredients", "allergens", "weight", "calories")
    assert sorted(rows_of_spark(dishes), key=str) == sorted(rows_of_spark(expected), key=str)
    builtin = catalog.builtin_templates(spark)
    assert builtin.where("kind = 'dish'").count() >= 9
    assert builtin.where("kind = 'commodity'").count() >= 9
    assert builtin.where(F.array_contains("ingredients", "tahini sauce (sesame, lemon, garlic)")
                         ).count() == 1


def test_every_schema_has_id_first():
    assert all(s.names[0] == "id" for s in SCHEMAS.values())


INGEST_ORACLE = """
CREATE TEMP TABLE bad_rules AS {rules};
CREATE TEMP TABLE a_users AS SELECT * FROM (SELECT DISTINCT * FROM users) u
  WHERE u.id NOT IN (SELECT row_id FROM bad_rules WHERE table_name = 'users')
  AND NOT (u.email IS NOT NULL AND EXISTS (SELECT 1 FROM users v WHERE v.email = u.email
                                          AND v.id < u.id));
CREATE TEMP TABLE a_couriers AS SELECT DISTINCT * FROM couriers WHERE id NOT IN
  (SELECT row_id FROM bad_rules WHERE table_name = 'couriers');
CREATE TEMP TABLE a_suppliers AS SELECT DISTINCT * FROM suppliers WHERE id NOT IN
  (SELECT row_id FROM bad_rules WHERE table_name = 'suppliers');
CREATE TEMP TABLE a_categories AS SELECT DISTINCT * FROM categories WHERE id NOT IN
  (SELECT row_id FROM bad_rules WHERE table_name = 'categories');
CREATE TEMP TABLE a_user_addresses AS SELECT DISTINCT * FROM user_addresses WHERE id NOT IN
  (SELECT row_id FROM bad_rules WHERE table_name = 'user_addresses')
  AND (user_id IS NULL OR user_id IN (SELECT id FROM a_users));
CREATE TEMP TABLE a_user_cards AS SELECT DISTINCT * FROM user_cards WHERE id NOT IN
  (SELECT row_id FROM bad_rules WHERE table_name = 'user_cards')
  AND (user_id IS NULL OR user_id IN (SELECT id FROM a_users));
CREATE TEMP TABLE a_payments AS SELECT DISTINCT * FROM payments WHERE id NOT IN
  (SELECT row_id FROM bad_rules WHERE table_name = 'payments')
  AND (card_id IS NULL OR card_id IN (SELECT id FROM a_user_cards));
CREATE TEMP TABLE a_delivery_orders AS SELECT DISTINCT * FROM delivery_orders WHERE id NOT IN
  (SELECT row_id FROM bad_rules WHERE table_name = 'delivery_orders')
  AND (user_id IS NULL OR user_id IN (SELECT id FROM a_users))
  AND (courier_id IS NULL OR courier_id IN (SELECT id FROM a_couriers))
  AND (payment_id IS NULL OR payment_id IN (SELECT id FROM a_payments));
CREATE TEMP TABLE a_dishes AS SELECT DISTINCT * FROM dishes WHERE id NOT IN
  (SELECT row_id FROM bad_rules WHERE table_name = 'dishes')
  AND (supplier_id IS NULL OR supplier_id IN (SELECT id FROM a_suppliers));
CREATE TEMP TABLE a_commodities AS SELECT DISTINCT * FROM commodities WHERE id NOT IN
  (SELECT row_id FROM bad_rules WHERE table_name = 'commodities')
  AND (supplier_id IS NULL OR supplier_id IN (SELECT id FROM a_suppliers));
CREATE TEMP TABLE a_orders_composition AS SELECT DISTINCT * FROM orders_composition
  WHERE id NOT IN (SELECT row_id FROM bad_rules WHERE table_name = 'orders_composition')
  AND (order_id IS NULL OR order_id IN (SELECT id FROM a_delivery_orders))
  AND (dish_id IS NULL OR dish_id IN (SELECT id FROM a_dishes))
  AND (commodity_id IS NULL OR commodity_id IN (SELECT id FROM a_commodities));
CREATE TEMP TABLE a_categories_to_targets AS SELECT DISTINCT * FROM categories_to_targets
  WHERE id NOT IN (SELECT row_id FROM bad_rules WHERE table_name = 'categories_to_targets')
  AND (dish_id IS NULL OR dish_id IN (SELECT id FROM a_dishes))
  AND (commodity_id IS NULL OR commodity_id IN (SELECT id FROM a_commodities))
  AND (category_id IS NULL OR category_id IN (SELECT id FROM a_categories));
"""


@pytest.mark.parametrize("folder", FOLDERS)
def test_ingest_matches_brute_force(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    con = duck(path)
    for statement in INGEST_ORACLE.format(rules=integrity.CHECK_COLUMNS_SQL).split(";"):
        if statement.strip():
            con.execute(statement)
    got = {r.table_name: (r.rows_read, r.rows_collapsed, r.rows_quarantined, r.rows_loaded)
           for r in maintenance.ingest_tables(spark, path).collect()}
    for name in FEED_TABLES:
        read, ids = con.execute(f"SELECT COUNT(*), COUNT(DISTINCT id) FROM {name}").fetchone()
        loaded = con.execute(f"SELECT COUNT(*) FROM a_{name}").fetchone()[0]
        assert got[name] == (read, read - ids, ids - loaded, loaded), name


def test_delete_rewrites_only_touched_files(spark, data_dir):
    root = os.path.join(scratch(), "store")
    store = TableStore(spark, root)
    orders = Tables(spark, os.path.join(data_dir, "sf0.01")).orders
    # Four folders of orders; only the one holding order 7 has rows of user 987654.
    parts = []
    for i in range(4):
        part = orders.where(F.col("id") % 4 == i)
        if i == 3:
            part = part.withColumn("user_id", F.when(F.col("id") == 7, 987654)
                                   .otherwise(F.col("user_id")))
        loc = store.write_snapshot("delivery_orders", part)
        parts.append(loc)
    store.set_locations("delivery_orders", parts)
    store.register("users", store.write_snapshot("users", spark.createDataFrame(
        [(987654, None, None, None, None, "0" * 64)], SCHEMAS["users"])), 987654)
    store.commit()
    before = set(TableStore(spark, root).read("delivery_orders").inputFiles())
    stats = {r.table_name: r.rows_deleted for r in
             maintenance.delete_cascade(store, "users", F.col("id") == 987654).collect()}
    assert stats["users"] == 1 and stats["delivery_orders"] == 1
    after_store = TableStore(spark, root)
    after = set(after_store.read("delivery_orders").inputFiles())
    assert len(before - after) >= 1 and len(before & after) >= 3
    assert after_store.read("delivery_orders").count() == orders.count() - 1
    assert after_store.read("delivery_orders").where("id = 7").count() == 0


def test_added_and_changed_files_are_seen(spark, data_dir):
    folder = scratch()
    for name in FEED_TABLES:
        if name != "users":
            shutil.copyfile(os.path.join(data_dir, "sf0.001", f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    users = pq.read_table(os.path.join(data_dir, "sf0.001", "users.parquet"))
    os.makedirs(os.path.join(folder, "users.parquet"))
    pq.write_table(users, os.path.join(folder, "users.parquet", "a.parquet"))
    count = lambda: {r.table_name: r.row_count for r in tables.load_tables(spark, folder).collect()}["users"]
    assert count() == len(users)
    pq.write_table(users, os.path.join(folder, "users.parquet", "b.parquet"))
    assert count() == 2 * len(users)
    for kind in (pa.int32(), pa.string()):
        changed = users.set_column(0, "id", users.column("id").cast(kind))
        pq.write_table(changed, os.path.join(folder, "users.parquet", "c.parquet"))
        with pytest.raises(tables.SchemaMismatch):
            tables.load_tables(spark, folder)


def test_zoned_timestamps_are_rejected(spark, data_dir):
    folder = scratch()
    orders = pq.read_table(os.path.join(data_dir, "sf0.001", "delivery_orders.parquet"))
    at = orders.schema.get_field_index("timestamp")
    pq.write_table(orders.set_column(at, "timestamp", orders.column("timestamp").cast(pa.timestamp("us", "UTC"))),
                   os.path.join(folder, "delivery_orders.parquet"))
    with pytest.raises(tables.SchemaMismatch):
        tables.read_table(spark, folder, "delivery_orders")


def test_children_stay_without_parents(spark):
    from mealgrid.synth.generate import sample_foreign_key

    rows = sample_foreign_key(spark.range(5), spark.range(0), 1, "none").collect()
    assert len(rows) == 5 and all(r.parent_id is None for r in rows)
