"""The history of menu prices, kept from daily snapshots of the menu."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mealgrid.sources.store import TableStore

LISTED = "kind string, item_id long, day date, price long, delivery long"
HISTORY = "kind string, item_id long, price long, valid_from date, valid_to date"
ITEM = ["kind", "item_id"]


def versions(listed: DataFrame) -> DataFrame:
    """Cut what each item cost on each snapshot day into versions: successive days at one price.

    A version ends on the first snapshot day on which its item is missing or has another price, and is open
    (``valid_to`` null) if there is none.  Days without any snapshot interrupt nothing.  Of several
    deliveries of one day the last counts.
    """
    # One row per day of the calendar, so a single task can number them.
    days = Window.orderBy("day")
    calendar = (listed.groupBy("day").agg(F.max("delivery").alias("delivery"))
                .select("day", "delivery", F.row_number().over(days).alias("_number"), F.lead("day").over(days).alias("_next")))
    history = Window.partitionBy(*ITEM).orderBy("day")
    goes_on = ((F.lag("_number").over(history) == F.col("_number") - 1) & (F.lag("price").over(history) == F.col("price")))
    return (listed.join(F.broadcast(calendar), ["day", "delivery"])
            .withColumn("_starts", F.when(goes_on, 0).otherwise(1))
            .withColumn("_version", F.sum("_starts").over(history))
            .groupBy(*ITEM, "_version")
            .agg(F.first("price").alias("price"), F.min("day").alias("valid_from"), F.max(F.struct("day", "_next"))["_next"].alias("valid_to"))
            .select(*ITEM, "price", "valid_from", "valid_to"))


def add_snapshots(store: TableStore, snapshots: DataFrame) -> DataFrame:
    """Add menu snapshots (kind, item_id, day, price) to the store and return the price history they lead to.

    Snapshots may come in any order and repeatedly, within a run or in a later one.  One that comes late
    corrects the history around its day; one delivered anew takes the place of that day's earlier one.
    A snapshot is all rows of a day; should it name an item twice, the higher price counts.  Rows with a
    null say nothing.

    Snapshots and history go to new folders and become current together when the store commits, so a run that
    stops before changes nothing and can be repeated.
    """
    delivery = len(store.locations("menu_snapshots"))
    fresh = store.new_location("menu_snapshots")
    (snapshots.select(F.col("kind").cast("string"), F.col("item_id").cast("long"), F.col("day").cast("date"), F.col("price").cast("long"))
     .dropna().groupBy(*ITEM, "day").agg(F.max("price").alias("price"))
     .withColumn("delivery", F.lit(delivery).cast("long")).write.parquet(fresh))
    store.add_location("menu_snapshots", fresh)
    listed = store.spark.read.schema(LISTED).parquet(*store.locations("menu_snapshots"))
    location = store.new_location("price_history")
    versions(listed).write.parquet(location)
    store.register("price_history", location)
    store.commit()
    return store.spark.read.schema(HISTORY).parquet(location)
