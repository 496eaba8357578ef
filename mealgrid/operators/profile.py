"""A profile of every column of the raw tables, from one scan of each table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mealgrid.schema import FEED_TABLES
from mealgrid.sources.tables import Tables

TRACKED = 10_000  # Values followed at once; a share is off by at most 3.5 / TRACKED.


def _text(value: Column, kind: T.DataType) -> Column:
    return F.hex(value) if isinstance(kind, T.BinaryType) else value.cast("string")


def profile_columns(df: DataFrame, name: str) -> DataFrame:
    """One row per column of ``df``: nulls, distinct values, the commonest one's share, smallest and largest.

    Counts of rows and nulls, and the two extremes, are exact.  The distinct count (error about 1%) and the
    largest share come from sketches of a fixed size over the values' hashes, so neither a column of unique
    values nor a hot one is shuffled: each task sends one row.
    """
    aggregates = [F.count("*").alias("_rows")]
    for i, field in enumerate(df.schema.fields):
        column = F.col(f"`{field.name}`")
        aggregates += [
            F.count(column).alias(f"_filled{i}"),
            F.hll_sketch_estimate(F.hll_sketch_agg(F.when(column.isNotNull(), F.xxhash64(column)), 14)).alias(f"_distinct{i}"),
            F.expr(f"approx_top_k(xxhash64(`{field.name}`), 1, {TRACKED}) FILTER (WHERE `{field.name}` IS NOT NULL)").alias(f"_top{i}"),
            F.min(column).alias(f"_min{i}"), F.max(column).alias(f"_max{i}")]

    def profile(i: int, field: T.StructField) -> Column:
        filled = F.col(f"_filled{i}")
        # Where no value stands out the sketch may name none: each then occurs about once.
        top = F.greatest(F.coalesce(F.get(f"_top{i}", F.lit(0))["count"], F.lit(1)), F.lit(1))
        return F.struct(
            F.lit(name).alias("table_name"), F.lit(field.name).alias("column_name"), F.col("_rows").alias("row_count"),
            (F.col("_rows") - filled).alias("null_count"),
            F.when(filled > 0, F.col(f"_distinct{i}")).otherwise(0).cast("double").alias("distinct_count"),
            F.when(filled > 0, F.least(top / filled, F.lit(1.0))).alias("top_share"),
            _text(F.col(f"_min{i}"), field.dataType).alias("min_value"), _text(F.col(f"_max{i}"), field.dataType).alias("max_value"))

    return df.agg(*aggregates).select(F.inline(F.array(*[profile(i, f) for i, f in enumerate(df.schema.fields)])))


def profile_tables(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Profile the twelve raw tables as stored, repeated rows included."""
    t = Tables.of(spark, source)
    return reduce(DataFrame.unionByName, [profile_columns(t[name], name) for name in FEED_TABLES])
