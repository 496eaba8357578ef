"""Copies of tables in which tokens take the place of personal data."""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mealgrid.session import new_run_dir
from mealgrid.sources.tables import Tables

PERSONAL = {
    "users": ("name", "surname", "email", "phone"),
    "user_addresses": ("address",),
    "user_cards": ("number",),
    "couriers": ("name", "phone"),
    "delivery_orders": ("target_address",),
}
LEFT_OUT = {"users": ("password_hash",)}


def token(value: Column | str, key: str) -> Column:
    """HMAC-SHA256 of a text, as 64 hex digits; null for null.

    Equal texts have equal tokens wherever they stand, and without the key nobody can work out
    the token of a guessed text.  The plan holds a form of the key, so keep event logs as private as the key.
    """
    secret = key.encode()
    secret = (hashlib.sha256(secret).digest() if len(secret) > 64 else secret).ljust(64, b"\0")
    inner, outer = (F.lit(bytearray(b ^ pad for b in secret)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, F.encode(value, "UTF-8")), 256))), 256)


def publish_masked_tables(spark: SparkSession, source, key: str, root: str | None = None) -> DataFrame:
    """Write masked copies of the customer, courier and order tables to the new folder ``root``.

    In ``{root}/{table}.parquet`` a token replaces each personal value, so tables can still be joined on them: an
    order's address equals a saved one exactly if their tokens do.  Password hashes are left out.
    Returns table_name, row_id, column_name and token of every personal value, read from the copies.
    """
    if not key:
        raise ValueError("masking needs a secret key")
    t, root = Tables.of(spark, source), (root or new_run_dir(spark, "masked")).rstrip("/")
    tokens = []
    for name, columns in PERSONAL.items():
        path = f"{root}/{name}.parquet"
        masked = t[name].drop(*LEFT_OUT.get(name, ())).withColumns({c: token(c, key) for c in columns})
        masked.write.parquet(path)
        copy = spark.read.schema(masked.schema).parquet(path)
        tokens.append(copy.select(F.lit(name).alias("table_name"), F.col("id").alias("row_id"), F.inline(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("token")) for c in columns]))))
    return reduce(DataFrame.unionByName, tokens)
