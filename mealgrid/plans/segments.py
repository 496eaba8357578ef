"""Groups of customers who buy alike."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mealgrid.operators.common import midnight, order_spend, stored
from mealgrid.sources.tables import Tables

MEASURES = ("order_count", "total_spent", "days_since_order")


def buying_measures(t: Tables, as_of: dt.date | str) -> DataFrame:
    """Per user_id of an order before ``as_of``: its orders, their cost at today's prices, whole days since the last."""
    last = F.max("timestamp")
    # A day that began after midnight isn't whole.
    days = F.datediff(midnight(as_of), last) - (last > F.to_date(last).cast("timestamp_ntz")).cast("int")
    orders = t.orders.where(F.col("user_id").isNotNull() & (F.col("timestamp") < midnight(as_of)))
    spend = order_spend(t).select(F.col("order_id").alias("id"), "spend")
    return (orders.select("id", "user_id", "timestamp").join(spend, "id", "left").groupBy("user_id")
            .agg(F.count("*").alias("order_count"), F.coalesce(F.sum("spend"), F.lit(0)).cast("long").alias("total_spent"),
                 days.cast("long").alias("days_since_order")))


def segment_customers(spark: SparkSession, source: "str | Tables", k: int = 5, as_of: dt.date | str = "2025-01-01",
                      starts: int = 4) -> DataFrame:
    """Divide the users who ordered before ``as_of`` into ``k`` segments, 1 being the one that spends most on average.

    Users are placed by the logarithms of their measures, each in units of its standard deviation, and grouped by
    k-means.  A single start may end in a poor division, so the best of several counts.  Users with
    equal measures share a segment; with fewer than ``k`` different users there are fewer segments.
    """
    users = stored(buying_measures(Tables.of(spark, source), as_of), "buying-measures")
    logs = {m: F.log1p(F.greatest(F.col(m), F.lit(0)).cast("double")) for m in MEASURES}
    spread = users.agg(F.count("*").alias("users"), *[F.stddev_pop(x).alias(m) for m, x in logs.items()]).first()
    if spread["users"] == 0:
        return users.withColumn("segment", F.lit(None).cast("int"))
    position = F.array(*[x / F.lit(spread[m]) if spread[m] > 1e-9 else F.lit(0.0) for m, x in logs.items()])
    placed = stored(users.withColumn("_position", position), "buying-positions")
    points = placed.withColumn("_vector", array_to_vector("_position"))
    fits = [KMeans(k=k, featuresCol="_vector", predictionCol="_cluster", seed=seed, maxIter=100, tol=1e-4, initSteps=4).fit(points)
            for seed in range(starts)]
    best = min(fits, key=lambda m: m.summary.trainingCost)
    grouped = best.transform(points).select("user_id", *MEASURES, "_cluster")
    means = grouped.groupBy("_cluster").agg(F.avg("total_spent").alias("mean")).collect()  # k rows
    order = sorted(means, key=lambda r: (-r["mean"], r["_cluster"]))
    names = F.create_map(*[F.lit(x) for i, r in enumerate(order, 1) for x in (r["_cluster"], i)])
    return grouped.select("user_id", *MEASURES, names[F.col("_cluster")].cast("int").alias("segment"))
