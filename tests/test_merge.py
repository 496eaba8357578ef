"""Merging feeds of order changes into a stored table."""

import datetime as dt

import pytest

from mealgrid.operators.merge import merge_changes
from mealgrid.schema import SCHEMAS
from mealgrid.session import new_run_dir
from mealgrid.sources.store import TableStore

T0 = dt.datetime(2024, 5, 1)
FEED = "id long, user_id long, timestamp timestamp_ntz, source_address string, target_address string, courier_id long, " \
       "status string, payment_id long, discount_id long, version long"


def order(i, status, user=1):
    return (i, user, T0, None, "x", None, status, i, None)


@pytest.fixture
def store(spark):
    store = TableStore(spark, new_run_dir(spark, "merge-test"))
    rows = spark.createDataFrame([order(1, "in_progress"), order(2, "in_progress"), order(3, None)], SCHEMAS["delivery_orders"])
    store.register("delivery_orders", store.write_snapshot("delivery_orders", rows), 3)
    store.commit()
    return store


def apply(store, *rows):
    """Changes by id and statuses after applying (order, version) pairs in one feed."""
    feed = store.spark.createDataFrame([(*o, v) for o, v in rows], FEED)
    got = merge_changes(TableStore(store.spark, store.root), "delivery_orders", feed).collect()
    assert len({r.id for r in got}) == len(got)
    # A reader that opens the store anew sees the same rows.
    seen = {r.id: r.status for r in TableStore(store.spark, store.root).read("delivery_orders").collect()}
    assert seen == {r.id: r.status for r in got}
    return {r.id: r.change for r in got}, seen


def test_highest_version_wins_whatever_the_order(store):
    feed = [(order(1, "delivered"), 2), (order(1, "canceled"), 1), (order(2, "in_progress"), 5), (order(3, None, user=None), 1),
            (order(9, "canceled"), 1), (order(9, "delivered"), 3), (order(9, "delivered"), 3), (order(None, "x"), 1), (order(1, "y"), None)]
    changes, status = apply(store, *feed)
    assert changes == {1: "updated", 2: "unchanged", 3: "updated", 9: "inserted"}
    assert status == {1: "delivered", 2: "in_progress", 3: None, 9: "delivered"}
    # Nulls replace what was stored.
    assert TableStore(store.spark, store.root).read("delivery_orders").where("id = 3").first().user_id is None

    again, same = apply(store, *feed)
    assert set(again.values()) == {"unchanged"} and same == status
    older, same = apply(store, (order(9, "in_progress"), 2), (order(1, "in_progress"), 1), (order(2, "late"), 4))
    assert set(older.values()) == {"unchanged"} and same == status
    newer, after = apply(store, (order(9, "canceled"), 4), (order(10, "new"), 1))
    assert newer == {1: "unchanged", 2: "unchanged", 3: "unchanged", 9: "updated", 10: "inserted"} and after[9] == "canceled"


def test_nothing_changes_when_a_run_stops_before_its_end(store, monkeypatch):
    monkeypatch.setattr(TableStore, "commit", lambda self: (_ for _ in ()).throw(RuntimeError("stopped")))
    with pytest.raises(RuntimeError):
        apply(store, (order(1, "delivered"), 2))
    monkeypatch.undo()
    assert {r.status for r in TableStore(store.spark, store.root).read("delivery_orders").collect()} == {"in_progress", None}
    assert apply(store, (order(1, "delivered"), 2))[0][1] == "updated"


def test_empty_feed_and_table(store):
    assert set(apply(store)[0].values()) == {"unchanged"}
    empty = TableStore(store.spark, new_run_dir(store.spark, "merge-test"))
    assert apply(empty, (order(1, "a"), 1))[0] == {1: "inserted"}
