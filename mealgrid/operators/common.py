"""Building blocks shared by the reports.

The costliest inputs are the order lines and the orders.  Replayed lines are
collapsed by id with map-side partial aggregation, so even a group of copies
holding a large share of all rows shrinks to one row per map task before its
shuffle.  Every report then aggregates lines per (order, key) before meeting the
orders, and per user or supplier after that, so a hot order, buyer or dish is
combined map-side before any shuffle and only aggregates cross the network.
The menu tables (suppliers, dishes, commodities, categories) stay one bounded
menu however many orders there are; Spark's size-checked broadcast (static
statistics, then adaptive execution at run time) decides when to broadcast them.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mealgrid.session import new_run_dir, shuffles_deleted
from mealgrid.sources.tables import Tables


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    What follows then starts from files that outlive any executor, and their size
    tells Spark which joins to broadcast.
    """
    path = new_run_dir(df.sparkSession, purpose)
    with shuffles_deleted(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def distinct_lines(t: Tables) -> DataFrame:
    """Order lines, one row per line id.

    Replays are verbatim copies, so keeping one row per id is exact.  Copies
    are dropped map-side first (partial aggregation), so however many copies of
    one line exist, at most one per map task is shuffled.
    """
    return t.lines


def dish_prices(t: Tables) -> DataFrame:
    return t.dishes.select(F.col("id").alias("dish_id"), F.col("cost").alias("dish_cost"),
                           F.col("supplier_id").alias("dish_supplier_id"))


def commodity_prices(t: Tables) -> DataFrame:
    return t.commodities.select(F.col("id").alias("commodity_id"),
                                F.col("cost").alias("commodity_cost"),
                                F.col("supplier_id").alias("commodity_supplier_id"))


def priced_lines(t: Tables) -> DataFrame:
    """Lines with the current cost of the named dish and commodity.

    ``spend`` is dish cost plus commodity cost, an absent or dangling item
    adding 0.  ``dish_cost`` stays null when the dish does not exist.
    """
    return (distinct_lines(t)
            .join(dish_prices(t), "dish_id", "left")
            .join(commodity_prices(t), "commodity_id", "left")
            .withColumn("spend", F.coalesce("dish_cost", F.lit(0))
                        + F.coalesce("commodity_cost", F.lit(0))))


def order_spend(t: Tables) -> DataFrame:
    """Per order id named by a line: line count and total spend.

    Partial aggregation combines an order's lines map-side, so what meets the
    orders is one row per order, not one per line.
    """
    return (priced_lines(t).groupBy("order_id")
            .agg(F.count("*").alias("line_count"), F.sum("spend").alias("spend")))


def month_start(ts: Column | str) -> Column:
    """First instant of the calendar month of a timestamp, as timestamp_ntz."""
    return F.trunc(F.to_date(ts), "MM").cast("timestamp_ntz")


def midnight(day: dt.date | str) -> Column:
    return F.lit(to_date(day)).cast("timestamp_ntz")


def to_date(day: dt.date | str) -> dt.date:
    return day if isinstance(day, dt.date) else dt.date.fromisoformat(day)


def months_before(as_of: dt.date | str, months: int) -> dt.datetime:
    """Midnight of ``as_of`` minus whole calendar months, clamping the day."""
    d = to_date(as_of)
    total = d.year * 12 + d.month - 1 - months
    y, m = divmod(total, 12)
    m += 1
    last = (dt.date(y + (m == 12), m % 12 + 1, 1) - dt.timedelta(days=1)).day
    return dt.datetime(y, m, min(d.day, last))


def days_before(as_of: dt.date | str, days: int) -> dt.datetime:
    d = to_date(as_of) - dt.timedelta(days=days)
    return dt.datetime(d.year, d.month, d.day)


def year_range(year: int) -> tuple[dt.datetime, dt.datetime]:
    """Half-open range of one calendar year, so Parquet can skip row groups."""
    return dt.datetime(year, 1, 1), dt.datetime(year + 1, 1, 1)


def ts_lit(value: dt.datetime) -> Column:
    return F.lit(value).cast("timestamp_ntz")


def in_range(ts: str, lo: dt.datetime, hi: dt.datetime) -> Column:
    return (F.col(ts) >= ts_lit(lo)) & (F.col(ts) < ts_lit(hi))


def exact_gt(sum_col: Column, count_col: Column, threshold) -> Column:
    """``sum / count > threshold`` compared exactly, without rounding a mean."""
    return sum_col > F.lit(Decimal(str(threshold))) * count_col


def exact_mean(sum_col: Column, count_col: Column) -> Column:
    """Exact mean as a high-scale decimal, for ordering and tie detection."""
    return sum_col.cast("decimal(30,4)") / count_col.cast("decimal(20,0)")


def mean_double(sum_col: Column, count_col: Column) -> Column:
    return sum_col.cast("double") / count_col.cast("double")


def top_k(df: DataFrame, k: int, *order: Column) -> DataFrame:
    """The first ``k`` rows in ``order``; planned as a bounded top-k, not a full sort."""
    return df.orderBy(*order).limit(k)


def attach(keys: DataFrame, wide: DataFrame, key: str = "id", how: str = "inner",
           columns: tuple[str, ...] | None = None) -> DataFrame:
    """Join aggregated key rows to the wide rows of their entity.

    ``keys`` carries ``key`` and computed measures; the result lists the entity's
    columns first, then the measures.
    """
    cols = list(columns or wide.columns)
    measures = [c for c in keys.columns if c != key]
    return wide.join(keys, key, how).select(*cols, *measures)
