"""As-of join: give each row the value that was in force at its time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _month(ts: Column | str) -> Column:
    """Calendar months since year 0, to join on."""
    return (F.year(ts) * 12 + F.month(ts)).cast("long")


def as_of(rows: DataFrame, history: DataFrame, key: str, at: str, since: str, value: str) -> DataFrame:
    """Add ``value`` as it was at time ``at``, from a history of (key, since, value).

    A value holds from ``since``, inclusive, until the key's next one.  Before its first value a key has
    the first, and at an unknown time the latest.  Without a history, or without a key, the value is null.
    History rows lacking any of the three say nothing; of several values from the same
    instant the largest holds.

    The history is cut at calendar months, so a row meets only the few values of its own month, in an
    ordinary equi-join: Spark may broadcast a small history, or split a key that is hot.
    """
    history = (history.select(key, since, value).dropna().groupBy(key, since).agg(F.max(value).alias(value)))
    # One month before the first change and one after the last stand for all earlier and later times.
    earliest, latest = (history.agg(f(_month(since))).scalar() for f in (F.min, F.max))
    order = Window.partitionBy(key).orderBy(since)
    first, until = F.lag(since).over(order).isNull(), F.lead(since).over(order)
    periods = history.select(
        F.col(key).alias("_key"), F.col(value), F.when(~first, F.col(since)).alias("_from"), until.alias("_until"))
    periods = periods.withColumn("_month", F.explode(F.sequence(
        F.coalesce(_month("_from"), earliest), F.coalesce(_month("_until"), latest))))
    month = F.greatest(F.least(F.coalesce(_month(at), latest), latest), earliest)
    # Rows without a key match nothing; any number will do, and unequal ones spread them over tasks.
    keyed = rows.withColumn("_at", F.when(F.col(key).isNull(), F.xxhash64(*rows.columns)).otherwise(month))
    return (keyed.join(periods, (F.col(key) == F.col("_key")) & (F.col("_at") == F.col("_month"))
                       & (F.col("_from").isNull() | (F.col(at).isNull() | (F.col(at) >= F.col("_from"))))
                       & (F.col("_until").isNull() | (F.col(at) < F.col("_until"))), "left")
            .select(*rows.columns, value))
