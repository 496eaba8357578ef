"""Reproducible shuffle of a table into shards by a permutation of its row numbers."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mealgrid.llm.tables import read_table
from mealgrid.operators.maintenance import assign_ids

ROUNDS = 4
MAX_WALKS = 64


def permuted(number: Column, rows: int, seed: int) -> Column:
    """Where a seeded permutation of 0 .. rows-1 sends ``number``.

    A Feistel network over pairs (left, right), taken modulo the sides of the smallest
    near-square grid that holds all rows, permutes the grid's cells; a number sent
    to one of the few cells beyond the last row is sent on until it lands on a row.
    The grid has fewer spare cells than one of its sides, so for up to 4,096 rows
    a walk of ``MAX_WALKS`` steps always lands; above that, one that doesn't has a
    probability below 64 ** -64, and raises an error.
    """
    wide = max(1, math.isqrt(max(rows, 1) - 1) + 1)
    high = max(1, -(-rows // wide))

    def once(x: Column) -> Column:
        left, right = F.pmod(x, F.lit(wide)), F.floor(x / F.lit(wide)).cast("long")
        for k in range(ROUNDS):
            if k % 2 == 0:
                left = F.pmod(left + F.pmod(F.xxhash64(F.lit(seed), F.lit(k), right), F.lit(wide)), F.lit(wide))
            else:
                right = F.pmod(right + F.pmod(F.xxhash64(F.lit(seed), F.lit(k), left), F.lit(high)), F.lit(high))
        return right * F.lit(wide) + left

    first = once(number)
    walked = F.aggregate(F.sequence(F.lit(1), F.lit(MAX_WALKS)), first,
                         lambda x, _: F.when(x < rows, x).otherwise(once(x)))
    found = F.when(first < rows, first).otherwise(walked)
    return F.when(found < rows, found).otherwise(F.raise_error(F.lit("the permutation did not land on a row")).cast("long"))


def shard_rows(docs: DataFrame, shards: int, order_by: list[str], seed: int = 7) -> DataFrame:
    """Shuffle rows into ``shards`` shards whose row counts differ by one at most.

    Rows are numbered in the order of the columns ``order_by``, the numbers are permuted,
    and the permuted number gives shard (remainder) and slot (quotient); slots of a shard
    run from 0 without gaps.  Whoever knows a row's number can compute its place without
    the table.  Adds row_number, shard and slot, replacing columns of these names.

    Nulls sort first; rows equal in ``order_by`` are interchangeable, so list columns that
    tell rows apart; an empty table gives an empty one; other columns pass through.
    """
    packed = docs.select(*[F.col(c).alias(f"k{i}") for i, c in enumerate(order_by)],
                         F.struct(*[c for c in docs.columns if c not in ("row_number", "shard", "slot")]).alias("row"))
    numbered = assign_ids(packed, [f"k{i}" for i in range(len(order_by))], -1)
    rows = numbered.agg(F.count("*")).first()[0]
    place = numbered.select("row.*", F.col("id").alias("row_number"), permuted(F.col("id"), rows, seed).alias("_place"))
    return place.select(*[c for c in place.columns if c != "_place"],
                        F.pmod("_place", F.lit(shards)).cast("int").alias("shard"),
                        F.floor(F.col("_place") / shards).cast("long").alias("slot"))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document among 24 shards of equal row counts."""
    text = F.encode("text", "UTF-8")
    docs = read_table(spark, folder, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit(bytearray()))).alias("text_crc32"))
    return shard_rows(docs, 24, ["doc_id", "text_crc32", "size"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "row_number")
