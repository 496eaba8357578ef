"""Integrity checks over the marketplace tables.

A columnar store accepts rows that a relational schema would refuse, so the
schema's rules are checked by jobs: not-null and length rules, unique keys and
foreign keys.  Each check scans a table once and shuffles only what it must:
violations, key counts, or distinct foreign-key values.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mealgrid.schema import FEED_TABLES, MAX_LENGTH, NOT_NULL, foreign_keys
from mealgrid.sources.tables import Tables


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def column_violations(df: DataFrame, table: str) -> DataFrame:
    """Rows of one table that break a not-null or length rule, as
    (table_name, row_id, column_name, rule); repeated rows repeat here."""
    checks = []
    for col in ("id", *NOT_NULL.get(table, ())):
        checks.append(F.when(F.col(col).isNull(),
                             F.struct(F.lit(col).alias("column_name"),
                                      F.lit("not_null").alias("rule"))))
    for col, limit in MAX_LENGTH.get(table, {}).items():
        checks.append(F.when(F.char_length(col) > limit,
                             F.struct(F.lit(col).alias("column_name"),
                                      F.lit("too_long").alias("rule"))))
    found = F.filter(F.array(*checks), lambda v: v.isNotNull())
    return (df.select(F.col("id").alias("row_id"), F.explode(found).alias("v"))
            .select(F.lit(table).alias("table_name"), "row_id", "v.column_name", "v.rule"))


def check_columns(spark: SparkSession, source, tables=FEED_TABLES) -> DataFrame:
    """Not-null and length violations in all tables."""
    t = Tables.of(spark, source)
    # One distinct over the union: a single small shuffle of violations only.
    return _union([column_violations(t[name], name) for name in tables]).distinct()


def _sql_columns() -> str:
    parts = []
    for table in FEED_TABLES:
        for col in ("id", *NOT_NULL[table]):
            parts.append(f"SELECT DISTINCT '{table}' AS table_name, id AS row_id, "
                         f"'{col}' AS column_name, 'not_null' AS rule FROM {table} "
                         f"WHERE {col} IS NULL")
        for col, limit in MAX_LENGTH.get(table, {}).items():
            parts.append(f"SELECT DISTINCT '{table}', id, '{col}', 'too_long' FROM {table} "
                         f"WHERE length({col}) > {limit}")
    return "\nUNION\n".join(parts)


CHECK_COLUMNS_SQL = _sql_columns()


def duplicate_values(df: DataFrame, table: str, column: str) -> DataFrame:
    """Values of one column stored more than once, with their occurrences; nulls skipped."""
    return (df.where(F.col(column).isNotNull()).groupBy(column).count()
            .where(F.col("count") > 1)
            .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                    F.col(column).cast("string").alias("value"),
                    F.col("count").alias("occurrences")))


def check_unique(spark: SparkSession, source, tables=FEED_TABLES) -> DataFrame:
    """Duplicate primary keys in every table and duplicate user emails (exact text)."""
    t = Tables.of(spark, source)
    frames = [duplicate_values(t[name], name, "id") for name in tables]
    if "users" in tables:
        frames.append(duplicate_values(t["users"], "users", "email"))
    return _union(frames)


CHECK_UNIQUE_SQL = "\nUNION ALL\n".join(
    [f"SELECT '{n}' AS table_name, 'id' AS column_name, CAST(id AS VARCHAR) AS value, "
     f"COUNT(*) AS occurrences FROM {n} WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1"
     for n in FEED_TABLES]
    + ["SELECT 'users', 'email', email, COUNT(*) FROM users WHERE email IS NOT NULL "
       "GROUP BY email HAVING COUNT(*) > 1"])


def orphans(child: DataFrame, child_name: str, column: str, parent: DataFrame) -> DataFrame:
    """Child rows whose non-null key names no parent id.

    The child's key column is first reduced to its distinct values (combined
    map-side, so a hot key costs one row per partition), anti-joined with the
    parent ids, and only the missing values are joined back to the rows.
    """
    keys = child.where(F.col(column).isNotNull()).select(F.col(column).alias("k")).distinct()
    missing = keys.join(parent.select(F.col("id").alias("k")), "k", "left_anti")
    return (child.join(missing, child[column] == missing["k"], "left_semi")
            .select(F.lit(child_name).alias("child_table"), F.lit(column).alias("fk_column"),
                    F.col("id").alias("child_id"), F.col(column).alias("missing_value")))


def check_foreign_keys(spark: SparkSession, source, tables=FEED_TABLES) -> DataFrame:
    """Orphan rows over every foreign key among ``tables``; null keys pass."""
    t = Tables.of(spark, source)
    return _union([orphans(t[fk.child], fk.child, fk.column, t[fk.parent])
                   for fk in foreign_keys(tables)]).distinct()


CHECK_FOREIGN_KEYS_SQL = "\nUNION\n".join(
    f"SELECT DISTINCT '{fk.child}' AS child_table, '{fk.column}' AS fk_column, "
    f"c.id AS child_id, c.{fk.column} AS missing_value FROM {fk.child} c "
    f"WHERE c.{fk.column} IS NOT NULL AND c.{fk.column} NOT IN (SELECT id FROM {fk.parent} "
    f"WHERE id IS NOT NULL)"
    for fk in foreign_keys(FEED_TABLES))
