"""Find accounts that belong to one person and merge them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mealgrid.operators.common import stored
from mealgrid.operators.components import smallest_reachable
from mealgrid.session import new_run_dir
from mealgrid.sources.store import TableStore
from mealgrid.sources.tables import Tables

OWNED = ("user_addresses", "user_cards", "delivery_orders")


def digits(text: str) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def same_person(t: Tables) -> DataFrame:
    """Users that are not their person's smallest id: id and account_id, that smallest id.

    Users are one person if they share an email (in lower case, without spaces around it), or the digits
    of a phone or saved card number, or if a chain of such users connects them.  Each
    value links its users to the smallest one among them, so a phone that many share costs one
    link for each, not one for each pair.
    """
    cards = t.user_cards.join(t.users.select(F.col("id").alias("user_id")), "user_id", "left_semi")
    values = reduce(DataFrame.unionByName, [
        t.users.select("id", F.lit("email").alias("kind"), F.lower(F.trim("email")).alias("value")),
        t.users.select("id", F.lit("phone").alias("kind"), digits("phone").alias("value")),
        cards.select(F.col("user_id").alias("id"), F.lit("card").alias("kind"), digits("number").alias("value")),
    ]).where(F.col("value") != "").distinct()
    shared = (values.groupBy("kind", "value").agg(F.min("id").alias("b"), F.max("id").alias("_last"))
              .where(F.col("b") < F.col("_last")).drop("_last"))
    links = values.join(shared, ["kind", "value"]).select(F.col("id").alias("a"), "b")
    return smallest_reachable(links).select(F.col("node").alias("id"), F.col("component").alias("account_id"))


def merge_accounts(store: TableStore) -> DataFrame:
    """Keep one account per person in the store, and hand it what the others had.

    The user with the smallest id stays; the others' rows are removed from the users, and their addresses,
    cards and orders get its id.  All four tables change in one commit, and a second run changes nothing.
    Returns one row per former user: id, account_id (the user kept), and how many addresses,
    cards and orders moved.
    """
    t = store.tables()
    merged = stored(same_person(t), "merged-users")
    moves = merged.select(F.col("id").alias("user_id"), "account_id")
    result = t.users.select("id").join(merged, "id", "left").withColumn("account_id", F.coalesce("account_id", "id"))
    locations = {"users": store.write_snapshot("users", t.users.join(merged, "id", "left_anti"))}
    for name in OWNED:
        counts = t[name].join(moves, "user_id").groupBy(F.col("user_id").alias("id")).agg(F.count("*").alias("_moved"))
        column = f"moved_{name.split('_')[-1]}"
        result = result.join(counts, "id", "left").withColumn(column, F.coalesce("_moved", F.lit(0)).cast("long")).drop("_moved")
        moved = t[name].join(moves, "user_id", "left").withColumn("user_id", F.coalesce("account_id", "user_id"))
        locations[name] = store.write_snapshot(name, moved)
    result = stored(result, "merge-report")
    for name, location in locations.items():
        store.register(name, location)
    store.commit()
    return result


def merge_duplicate_users(spark: SparkSession, source) -> DataFrame:
    """Merge the accounts of each person in a store seeded from ``source``."""
    store = TableStore(spark, new_run_dir(spark, "store"))
    store.seed_from(source, ("users", *OWNED))
    return merge_accounts(store)
