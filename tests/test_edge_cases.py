"""Small hand-built tables for the reports whose semantics are easy to get wrong."""

import datetime as dt
from decimal import Decimal
from mealgrid.plans import menu as M
from mealgrid.plans import orders as O
from mealgrid.plans import suppliers as S
from mealgrid.schema import SCHEMAS
from mealgrid.sources.tables import Tables

TS = dt.datetime


def frame(spark, table, rows):
    """Rows given as dicts; unmentioned columns are null."""
    names = SCHEMAS[table].names
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], SCHEMAS[table])


def bundle(spark, **tables):
    return Tables.of_frames(spark, **{k: frame(spark, k, v) for k, v in tables.items()})


def user(i):
    return {"id": i, "name": f"n{i}", "password_hash": "0" * 64}


def supplier(i):
    return {"id": i, "name": f"s{i}", "work_time_start": 0, "work_time_end": 43200,
            "rating": Decimal("3.00"), "address": f"{i} Road"}


def dish(i, sup, cost=100, rating="3.00", name=None):
    return {"id": i, "supplier_id": sup, "name": name or f"d{i}", "cost": cost, "weight": 1,
            "calories": 1, "allergens": "", "rating": Decimal(rating)}


def commodity(i, sup, cost=100):
    return {"id": i, "supplier_id": sup, "name": f"c{i}", "cost": cost, "ingredients": "x",
            "weight": 1, "rating": Decimal("3.00")}


def ids(df, col="id"):
    return sorted(r[col] for r in df.collect())


def test_stale_dishes_not_in_with_null(spark):
    recent = TS(2024, 12, 30)
    base = dict(suppliers=[supplier(1)], dishes=[dish(1, 1), dish(2, 1)],
                commodities=[commodity(9, 1)],
                delivery_orders=[{"id": 1, "user_id": 1, "timestamp": recent}])
    with_goods = bundle(spark, orders_composition=[
        {"id": 1, "order_id": 1, "dish_id": 1}, {"id": 2, "order_id": 1, "commodity_id": 9}],
        **base)
    assert ids(M.stale_dishes(spark, with_goods)) == []
    assert ids(M.stale_dishes_intended(spark, with_goods)) == [2]
    dishes_only = bundle(spark, orders_composition=[{"id": 1, "order_id": 1, "dish_id": 1}],
                         **base)
    assert ids(M.stale_dishes(spark, dishes_only)) == [2]
    assert ids(M.stale_dishes_intended(spark, dishes_only)) == [2]


def test_lowest_selling_filter_after_outer_joins(spark):
    t = bundle(spark, suppliers=[supplier(1), supplier(2), supplier(3)],
               dishes=[dish(10, 1, cost=300), dish(20, 2, cost=50)],
               orders_composition=[{"id": 1, "order_id": 1, "dish_id": 20}],
               delivery_orders=[{"id": 1, "timestamp": TS(2024, 1, 5)}])
    got = {r.id: r.total_sales for r in S.lowest_selling_suppliers(spark, t, k=20).collect()}
    assert got == {3: 0, 1: 300}
    got = {r.id: r.total_sales
           for r in S.lowest_selling_suppliers_intended(spark, t, k=20).collect()}
    assert got == {1: 0, 2: 0, 3: 0}


def test_peak_months_lines_versus_orders(spark):
    t = bundle(spark, suppliers=[supplier(1)], dishes=[dish(1, 1)],
               delivery_orders=[{"id": 1, "timestamp": TS(2024, 1, 10)},
                                {"id": 2, "timestamp": TS(2024, 2, 10)},
                                {"id": 3, "timestamp": TS(2024, 2, 11)}],
               orders_composition=[{"id": 1, "order_id": 1, "dish_id": 1},
                                   {"id": 2, "order_id": 1, "dish_id": 1},
                                   {"id": 3, "order_id": 1, "dish_id": 1},
                                   {"id": 4, "order_id": 2, "dish_id": 1},
                                   {"id": 5, "order_id": 3, "dish_id": 1}])
    got = [(r.month, r.order_count) for r in S.supplier_peak_months(spark, t).collect()]
    assert got == [(TS(2024, 1, 1), 3)]
    got = [(r.month, r.order_count)
           for r in S.supplier_peak_months_intended(spark, t).collect()]
    assert got == [(TS(2024, 2, 1), 2)]


def test_dishes_ordered_between_upper_bound_is_midnight(spark):
    t = bundle(spark, suppliers=[supplier(1)], dishes=[dish(1, 1)],
               delivery_orders=[{"id": 1, "timestamp": TS(2024, 3, 31)},
                                {"id": 2, "timestamp": TS(2024, 3, 31, 0, 0, 1)}],
               orders_composition=[{"id": 1, "order_id": 1, "dish_id": 1},
                                   {"id": 2, "order_id": 2, "dish_id": 1}])
    got = [r.order_time for r in M.dishes_ordered_between(spark, t).collect()]
    assert got == [TS(2024, 3, 31)]


def test_recent_orders_cutoff_clamps_month_end(spark):
    t = bundle(spark, delivery_orders=[{"id": 1, "timestamp": TS(2024, 2, 28, 23, 59, 59)},
                                       {"id": 2, "timestamp": TS(2024, 2, 29)},
                                       {"id": 3, "timestamp": TS(2024, 4, 5)}])
    got = [r.id for r in O.recent_orders(spark, t, as_of="2024-03-31").collect()]
    assert got == [3, 2]


def test_high_rated_menus_exact_mean(spark):
    dishes = [dish(i, 1, rating="4.50") for i in range(1, 7)]
    dishes += [dish(10 + i, 2, rating="4.50") for i in range(5)] + [dish(20, 2, rating="4.51")]
    t = bundle(spark, suppliers=[supplier(1), supplier(2)], dishes=dishes)
    assert ids(S.high_rated_menus(spark, t)) == [2]


def test_order_dayparts_labels_and_null_last(spark):
    hours = [5, 6, 11, 12, 17, 18, 23]
    orders = [{"id": i + 1, "timestamp": TS(2024, 1, 1, h)} for i, h in enumerate(hours)]
    orders.append({"id": 99, "timestamp": None})
    got = [(r.id, r.delivery_time_category)
           for r in O.order_dayparts(spark, bundle(spark, delivery_orders=orders)).collect()]
    assert [c for _, c in got] == ["night", "morning", "morning", "afternoon", "afternoon",
                                   "evening", "evening", "night"]
    assert got[-1][0] == 99


def test_size_classes_and_price_bands_boundaries(spark):
    sizes = {1: 0, 2: 4, 3: 5, 4: 15, 5: 16}
    dishes, n = [], 0
    for sup, count in sizes.items():
        for _ in range(count):
            n += 1
            dishes.append(dish(n, sup))
    t = bundle(spark, suppliers=[supplier(i) for i in sizes], dishes=dishes)
    got = {r.id: r.size_category for r in S.supplier_size_classes(spark, t).collect()}
    assert got == {1: "low", 2: "low", 3: "medium", 4: "medium", 5: "high"}
    t = bundle(spark, suppliers=[supplier(1)],
               dishes=[dish(1, 1, cost=499), dish(2, 1, cost=500)],
               commodities=[commodity(3, 1, cost=1000), commodity(4, 1, cost=1001)])
    r = S.supplier_price_bands(spark, t).collect()[0]
    assert (r.low_price, r.medium_price, r.high_price) == (1, 2, 1)


def test_premium_suppliers_includes_empty_menus(spark):
    t = bundle(spark, suppliers=[supplier(i) for i in (1, 2, 3, 4)],
               dishes=[dish(1, 1, cost=100), dish(2, 2, cost=200), dish(3, 3, cost=300)])
    assert ids(S.premium_suppliers(spark, t)) == [3, 4]
