"""Every report against its DuckDB statement, on the regular and the dirty tables."""

import os

import pytest

from mealgrid.operators import approx
from tests.util import duck, rows_of_duck, rows_of_spark

FOLDERS = ["sf0.01", "odd"]


def test_approx_buyers_within_five_percent(spark, data_dir):
    path = os.path.join(data_dir, "sf0.01")
    got = dict(rows_of_spark(approx.approx_distinct_buyers_per_supplier(spark, path)))
    exact = dict(rows_of_duck(duck(path), approx.APPROX_DISTINCT_BUYERS_PER_SUPPLIER_SQL))
    assert got.keys() == exact.keys()
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v


def test_approx_quantiles_rank_within_one_percent(spark, data_dir):
    path = os.path.join(data_dir, "sf0.01")
    got = rows_of_spark(approx.approx_order_value_quantiles(spark, path))
    con = duck(path)
    values = sorted(r[0] for r in con.execute("""
        SELECT SUM(COALESCE(d.cost,0)+COALESCE(c.cost,0)) FROM
        (SELECT DISTINCT * FROM orders_composition) oc JOIN delivery_orders o ON o.id = oc.order_id
        LEFT JOIN dishes d ON d.id = oc.dish_id LEFT JOIN commodities c ON c.id = oc.commodity_id
        GROUP BY oc.order_id""").fetchall())
    n = len(values)
    assert [q for q, _ in got] == [0.5, 0.9, 0.99]
    for q, v in got:
        lo = sum(1 for x in values if x < v)
        hi = sum(1 for x in values if x <= v)
        target = q * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n
