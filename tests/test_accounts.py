"""Merging the accounts of one person, against groups found one link at a time."""

import os
import re
from collections import Counter

import pytest

from mealgrid.operators.accounts import OWNED, merge_accounts, merge_duplicate_users
from mealgrid.schema import SCHEMAS
from mealgrid.session import new_run_dir
from mealgrid.sources.store import TableStore
from mealgrid.sources.tables import Tables


def expected(t):
    users = {r.id: r for r in t.users.collect()}
    holders = {}
    for r in users.values():
        for kind, value in (("email", (r.email or "").strip(" ").lower()), ("phone", re.sub("[^0-9]", "", r.phone or ""))):
            holders.setdefault((kind, value), set()).add(r.id)
    for r in t.user_cards.collect():
        if r.user_id in users:
            holders.setdefault(("card", re.sub("[^0-9]", "", r.number or "")), set()).add(r.user_id)
    root = {i: i for i in users}

    def find(i):
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i
    for (_, value), ids in holders.items():
        for i in ids if value else ():
            a, b = sorted((find(i), find(min(ids))))
            root[b] = a
    moved = {name: Counter(r.user_id for r in t[name].select("user_id").collect()) for name in OWNED}
    return sorted((i, find(i), *((moved[name][i] if find(i) != i else 0) for name in OWNED)) for i in users)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_real_tables(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    got = merge_duplicate_users(spark, path)
    assert got.columns == ["id", "account_id", "moved_addresses", "moved_cards", "moved_orders"]
    rows = sorted(tuple(r) for r in got.collect())
    assert rows == expected(Tables(spark, path)) and any(i != a for i, a, *_ in rows)


def made_up(spark):
    """Made-up users: a chain through email, phone and card; one phone of many; values with nothing to compare."""
    users = [(1, "A@x.org ", "+7 (900) 1"), (2, "a@X.org", "555"), (3, None, "5-5-5"), (4, "d@x.org", None), (5, " ", "n/a"), (6, "", "-")]
    users += [(i, f"u{i}@x.org", "8 800") for i in range(100, 400)]
    row = lambda i, email, phone: (i, None, None, email, phone, "h")
    return {
        "users": spark.createDataFrame([row(*u) for u in users], SCHEMAS["users"]),
        "user_cards": spark.createDataFrame([(1, 3, "4000 1"), (2, 4, "40001"), (3, 77, "12"), (4, 5, "12"), (5, 6, "x")], SCHEMAS["user_cards"]),
        "user_addresses": spark.createDataFrame([(1, 4, "here"), (2, 77, "there")], SCHEMAS["user_addresses"]),
        "delivery_orders": spark.createDataFrame([(1, 2) + (None,) * 7, (2, None) + (None,) * 7, (3, 399) + (None,) * 7], SCHEMAS["delivery_orders"]),
    }


def test_chains_and_second_run(spark):
    store = TableStore(spark, new_run_dir(spark, "accounts-test"))
    for name, rows in made_up(spark).items():
        store.register(name, store.write_snapshot(name, rows))
    store.commit()
    want = expected(store.tables())
    assert {i: a for i, a, *_ in want if i < 10} == {1: 1, 2: 1, 3: 1, 4: 1, 5: 5, 6: 6}
    assert sorted(tuple(r) for r in merge_accounts(store).collect()) == want
    t = TableStore(spark, store.root).tables()
    assert sorted(r.id for r in t.users.collect()) == [1, 5, 6, 100]
    assert {r.id: r.user_id for r in t.user_addresses.collect()} == {1: 1, 2: 77}
    assert {r.id: r.user_id for r in t.user_cards.collect()} == {1: 1, 2: 1, 3: 77, 4: 5, 5: 6}
    assert {r.id: r.user_id for r in t.orders.collect()} == {1: 1, 2: None, 3: 100}
    again = merge_accounts(TableStore(spark, store.root)).collect()
    assert len(again) == 4 and all(r.id == r.account_id and not (r.moved_addresses or r.moved_cards or r.moved_orders) for r in again)
