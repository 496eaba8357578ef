"""Helpers to compare a Spark result with a DuckDB statement over the same files."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

from mealgrid.schema import FEED_TABLES


def duck(path: str):
    con = duckdb.connect()
    for name in FEED_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of_spark(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql):
    return [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()]


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def same_bag(a, b):
    return sorted(a, key=_key) == sorted(b, key=_key)


def assert_same(spark_rows, duck_rows, ordered_by=None):
    assert len(spark_rows) == len(duck_rows), (len(spark_rows), len(duck_rows))
    if not same_bag(spark_rows, duck_rows):
        sa, sb = sorted(spark_rows, key=_key), sorted(duck_rows, key=_key)
        diff = [(x, y) for x, y in zip(sa, sb) if x != y][:5]
        raise AssertionError(f"rows differ, first: {diff}")
    if ordered_by is not None:
        assert [r[ordered_by] for r in spark_rows] == [r[ordered_by] for r in duck_rows]
