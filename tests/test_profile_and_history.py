"""Column profiles and menu price history, against plain Python."""

import datetime as dt
import os
import random
from collections import Counter

from pyspark.sql import functions as F

from mealgrid.operators.price_history import add_snapshots
from mealgrid.operators.profile import profile_columns, profile_tables
from mealgrid.session import new_run_dir
from mealgrid.sources.store import TableStore
from mealgrid.sources.tables import Tables

DAY = dt.date(2024, 1, 1)


def test_profile_matches_counts(spark, data_dir):
    for folder in ("sf0.01", "odd"):
        t = Tables(spark, os.path.join(data_dir, folder))
        got = {(r.table_name, r.column_name): r for r in profile_tables(spark, t).collect()}
        for table in ("users", "delivery_orders", "orders_composition", "dishes"):
            rows = t[table].collect()
            for field in t[table].schema.fields:
                r = got[table, field.name]
                values = Counter(row[field.name] for row in rows if row[field.name] is not None)
                filled = sum(values.values())
                assert (r.row_count, r.null_count) == (len(rows), len(rows) - filled)
                assert abs(r.distinct_count - len(values)) <= 0.05 * len(values)
                if not filled:
                    assert (r.top_share, r.min_value, r.max_value) == (None, None, None)
                    continue
                assert abs(r.top_share - values.most_common(1)[0][1] / filled) <= 0.01
                if field.dataType.typeName() == "string":
                    # Text sorts by its UTF-8 bytes.
                    assert (r.min_value, r.max_value) == (min(values, key=str.encode), max(values, key=str.encode))
                elif field.dataType.typeName() == "long":
                    assert (int(r.min_value), int(r.max_value)) == (min(values), max(values))


def test_profile_of_odd_values(spark):
    df = spark.createDataFrame([("", 9, None), (" a", 10, None), ("A", 10, None), ("a", None, None), ("á", 10, None), ("á", -3, None)],
                               "`a text` string, n int, nothing binary")
    rows = {r.column_name: r for r in profile_columns(df, "made up").collect()}
    assert round(rows["a text"].distinct_count) == 6 and rows["a text"].min_value == ""
    assert (rows["n"].min_value, rows["n"].max_value, round(rows["n"].top_share, 6)) == ("-3", "10", 0.6)
    assert tuple(rows["nothing"])[2:] == (6, 6, 0.0, None, None, None)
    empty = profile_columns(df.limit(0), "made up").collect()
    assert [tuple(r)[2:] for r in empty] == [(0, 0, 0.0, None, None, None)] * 3


def plain_history(snapshots):
    """Versions found by walking through the days; ``snapshots`` maps a day to its {item: price}."""
    days, running, out = sorted(snapshots), {}, set()
    for day in days:
        for item in list(running):
            if snapshots[day].get(item) != running[item][0]:
                price, since = running.pop(item)
                out.add((*item, price, since, day))
        for item, price in snapshots[day].items():
            running.setdefault(item, (price, day))
    return out | {(*item, price, since, None) for item, (price, since) in running.items()}


def rows_of(snapshots, days):
    return [(kind, i, day, price) for day in days for (kind, i), price in snapshots[day].items()]


def test_price_history(spark):
    rng = random.Random(3)
    # Some days have no snapshot at all; items come, go and change.
    days = [DAY + dt.timedelta(days=d) for d in range(40) if d % 9 != 4]
    snapshots = {day: {(kind, i): rng.choice([5, 5, 5, 6]) for kind in ("dish", "commodity") for i in range(6) if rng.random() < 0.9}
                 for day in days}
    schema = "kind string, item_id long, day date, price long"
    store = TableStore(spark, new_run_dir(spark, "history-test"))

    def add(rows):
        rng.shuffle(rows)
        return {tuple(r) for r in add_snapshots(store, spark.createDataFrame(rows, schema)).collect()}

    late = set(rng.sample(days, 8))
    early = [d for d in days if d not in late]
    first = add(rows_of(snapshots, early) * 2 + [(None, 1, DAY, 5), ("dish", 1, None, 5), ("dish", 99, DAY, None)])
    assert first == plain_history({d: snapshots[d] for d in early})
    assert add(rows_of(snapshots, early[:5])) == first
    assert add(rows_of(snapshots, late)) == plain_history(snapshots)
    # A day delivered anew counts as it came last, also for an item that it no longer lists.
    snapshots[days[3]] = {("dish", 0): 50}
    assert add(rows_of(snapshots, [days[3]])) == plain_history(snapshots)
    assert add([]) == plain_history(snapshots)
    again = TableStore(spark, store.root)
    assert {tuple(r) for r in add_snapshots(again, spark.createDataFrame([], schema)).collect()} == plain_history(snapshots)
