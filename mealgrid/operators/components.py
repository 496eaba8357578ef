"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealgrid.operators.common import stored


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or smaller) neighbours to the smallest node around it."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else edges
    least = both.groupBy("a").agg(F.min("b").alias("_least")).withColumn("_least", F.least("a", "_least"))
    moved = both.join(least, "a")
    if larger:
        return moved.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("_least").alias("b")).distinct()
    own = least.select("a", F.col("_least").alias("b"))
    return (moved.select(F.col("b").alias("a"), F.col("_least").alias("b")).unionByName(own)
            .where(F.col("a") > F.col("b")).distinct())


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """For each node with an edge, except the smallest of its component: node and component.

    ``edges`` has columns a and b of one integer type.  Every round turns neighbourhoods into
    stars around their smallest node, until nothing changes; the number of rounds grows
    with the logarithm of the longest path, and no component is gathered anywhere.
    """
    now = stored(edges.where(F.col("a") != F.col("b"))
                 .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    mark = None
    while True:
        now = stored(_star(_star(now, True), False), "edges")
        seen = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == mark:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component"))
        mark = seen
