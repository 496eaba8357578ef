"""Bring a stored table up to date from a feed of new and changed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mealgrid.operators.common import stored
from mealgrid.schema import SCHEMAS
from mealgrid.sources.store import TableStore

VERSIONS = T.StructType([T.StructField("id", T.LongType()), T.StructField("version", T.LongType())])


def merge_changes(store: TableStore, table: str, feed: DataFrame) -> DataFrame:
    """Apply a feed to a stored table and return all of its rows, each with its ``change``.

    ``feed`` has the table's columns and version.  Rows may come repeatedly, late or out of order: of
    each id the highest version counts (of different rows with that version the one whose columns sort last),
    and only if it is above the one applied last, which the store remembers beside the table.  So neither a
    repeated feed nor an older version in a later run changes anything.  A row that counts replaces the
    whole stored one, nulls included.  change is 'inserted', 'updated' if any column differs, or 'unchanged'.

    Feed rows without an id or version are ignored.  Table and versions are written to new folders
    first and become current together, when the store commits; a run that stops before leaves both as
    they were.  The stored table is joined only with rows that are new to it, so a small feed is broadcast
    and the table isn't shuffled.
    """
    names = SCHEMAS[table].names
    applied = f"{table}_versions"
    folders = store.locations(applied)
    versions = store.spark.read.schema(VERSIONS).parquet(*folders) if folders else store.spark.createDataFrame([], VERSIONS)

    row = F.struct("version", *[c for c in names if c != "id"])
    latest = feed.dropna(subset=["id", "version"]).groupBy("id").agg(F.max(row).alias("_new"))
    known = versions.withColumnRenamed("version", "_applied")
    fresh = stored(latest.join(known, "id", "left").where(F.col("_applied").isNull() | (F.col("_new.version") > F.col("_applied")))
                   .select("id", "_new"), "merge-fresh")

    before = store.read(table)
    hit = F.col("_new").isNotNull()
    same = F.lit(True)
    for c in names[1:]:
        same = same & F.col(c).eqNullSafe(F.col(f"_new.{c}"))
    kept = before.join(fresh, "id", "left").select(
        "id", *[F.when(hit, F.col(f"_new.{c}")).otherwise(F.col(c)).alias(c) for c in names[1:]],
        F.when(hit & ~same, "updated").otherwise("unchanged").alias("change"))
    present = before.join(fresh.select("id"), "id", "left_semi").select("id")
    added = fresh.join(present, "id", "left_anti").select("id", *[f"_new.{c}" for c in names[1:]], F.lit("inserted").alias("change"))

    location = store.new_location(table)
    kept.unionByName(added).write.parquet(location)
    marks = fresh.select("id", F.col("_new.version").cast("long").alias("version"))
    noted = store.new_location(applied)
    versions.join(marks, "id", "left_anti").unionByName(marks).write.parquet(noted)
    merged = store.spark.read.schema(T.StructType([*SCHEMAS[table].fields, T.StructField("change", T.StringType())])).parquet(location)
    store.register(table, location, merged.agg(F.max("id")).first()[0])
    store.register(applied, noted)
    store.commit()
    return merged
