"""Table maintenance: id assignment, defaults, validated loads, deletes and reset.

These jobs do what a relational database does on insert and delete (serial
ids, column defaults, constraint checks, cascading foreign-key actions), as
distributed Spark jobs over immutable snapshots in a ``TableStore``.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from decimal import Decimal
from functools import reduce
from urllib.parse import unquote, urlparse

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mealgrid.operators.integrity import column_violations
from mealgrid.schema import FEED_TABLES, SCHEMAS, foreign_keys, parents_first
from mealgrid.session import new_run_dir
from mealgrid.sources.store import TableStore, list_dir, path_exists
from mealgrid.sources.tables import Tables, file_state

# Columns filled with the load time when a batch omits them.
LOAD_TIME_COLUMNS = {"delivery_orders": ("timestamp",), "payments": ("timestamp",)}


# ---------------------------------------------------------------- ids
def assign_ids(df: DataFrame, order_by: list[str], after: int | None,
               spark: SparkSession | None = None) -> DataFrame:
    """Give rows dense ids ``after + 1, after + 2, ...`` in ``order_by`` order.

    Ascending, nulls first, text by code point.  The rows are range-partitioned
    and sorted within partitions, written once as a checkpoint so partition
    contents are fixed, then each row's id is its partition's offset (a prefix
    sum over one count per partition) plus its position inside the partition.
    No step gathers the rows into a single partition.
    """
    spark = spark or df.sparkSession
    # The input position breaks ties, so a run of identical rows (interchangeable
    # for numbering) can still be split between range partitions.
    keys = [F.col(c).asc_nulls_first() for c in order_by] + [F.col("_tie")]
    tied = df.withColumn("_tie", F.monotonically_increasing_id())
    ranged = (tied.repartitionByRange(*keys).sortWithinPartitions(*keys).drop("_tie")
              .checkpoint(eager=True))
    mid = F.monotonically_increasing_id()
    placed = ranged.withColumn("_mid", mid).select(
        "*", F.shiftright("_mid", 33).alias("_part"),
        (F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))).alias("_pos"))
    sizes = placed.groupBy("_part").agg(F.count("*").alias("_n"))
    # One row per partition: bounded by the partition count, not the data.
    offsets = F.broadcast(sizes.select(
        "_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset")))
    base = F.lit(int(after or 0))
    return (placed.join(offsets, "_part")
            .select((base + F.col("_offset") + F.col("_pos") + 1).alias("id"),
                    *[c for c in df.columns if c != "id"]))


# ---------------------------------------------------------------- defaults
def apply_defaults(df: DataFrame, table: str, now: dt.datetime) -> DataFrame:
    """Fill columns a batch omits: load time for timestamps, null otherwise.

    A column that is present keeps its values, nulls included.
    """
    present = set(df.columns)
    cols = []
    for field in SCHEMAS[table].fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType))
        elif field.name in LOAD_TIME_COLUMNS.get(table, ()):
            cols.append(F.lit(now).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(cols)


# ---------------------------------------------------------------- append
class ValidationError(ValueError):
    """A batch breaks the schema's rules; nothing was written."""


def bulk_append(store: TableStore, table: str, batch: DataFrame) -> DataFrame:
    """All-or-nothing append of a validated batch; returns (table_name, rows_appended).

    Validation runs first: not-null and length rules, and ids unique within the
    batch and against the stored rows.  The stored ids are scanned only when a
    batch id is not above the table's high-water mark.  Then only the batch is
    written, as one more folder of the table, and a new manifest version makes
    it visible; a failure before that commit leaves the table as it was.
    """
    spark = store.spark
    batch = batch.select([F.col(f.name).cast(f.dataType) for f in SCHEMAS[table].fields])
    bad_rules = column_violations(batch, table).limit(1).count()
    dup_in_batch = batch.groupBy("id").count().where(F.col("count") > 1).limit(1).count()
    mark = store.high_water_mark(table)
    low = batch.agg(F.min("id")).first()[0]
    clash = 0
    if mark is not None and low is not None and low <= mark:
        clash = (batch.select("id").join(store.read(table).select("id"), "id", "left_semi")
                 .limit(1).count())
    if bad_rules or dup_in_batch or clash:
        raise ValidationError(
            f"{table}: batch rejected (rule violations: {bool(bad_rules)}, "
            f"duplicate ids: {bool(dup_in_batch)}, ids already stored: {bool(clash)})")
    location = store.new_location(table)
    batch.write.parquet(location)
    written = spark.read.schema(SCHEMAS[table]).parquet(location)
    appended, top = written.agg(F.count("*"), F.max("id")).first()
    store.add_location(table, location, top)
    store.commit()
    return spark.createDataFrame([(table, int(appended))], "table_name string, rows_appended long")


# ---------------------------------------------------------------- deletes
def _ids(df: DataFrame) -> DataFrame:
    return df.select("id").distinct()


def doomed_rows(t: Tables, table: str, condition: Column, tables=FEED_TABLES,
                materialize=None) -> dict[str, DataFrame]:
    """Ids of rows deleted by a delete on ``table`` and its cascades, parents first.

    ``materialize`` (optional) stores each id set before children use it, so
    the decision for a parent is fixed before its children are decided.
    """
    doomed: dict[str, DataFrame] = {}
    fks = foreign_keys(tables)
    for name in parents_first(tables):
        parts = []
        if name == table:
            parts.append(_ids(t[name].where(condition)))
        for fk in fks:
            if fk.child == name and fk.on_delete == "cascade" and fk.parent in doomed:
                hit = doomed[fk.parent].select(F.col("id").alias(fk.column))
                parts.append(_ids(t[name].join(hit, fk.column, "left_semi")))
        if parts:
            ids = reduce(DataFrame.unionByName, parts).distinct()
            doomed[name] = materialize(name, ids) if materialize else ids
    return doomed


def apply_delete(t: Tables, doomed: dict[str, DataFrame], tables=FEED_TABLES,
                 carry: tuple[str, ...] = ()):
    """Every row of each changed table, marked, and per-table counts.

    Each marked frame has the table's columns (set-null keys that name a
    deleted parent already cleared), the ``carry`` columns, ``_deleted`` and
    ``_touched`` (deleted or changed).  Deleted rows are found by id.  Counts
    are of stored rows, repeated rows each time.
    """
    fks = foreign_keys(tables)
    changed: dict[str, DataFrame] = {}
    stats = []
    for name in parents_first(tables):
        nulls = [fk for fk in fks
                 if fk.child == name and fk.on_delete == "set_null" and fk.parent in doomed]
        if name not in doomed and not nulls:
            continue
        df = t[name]
        if name in doomed:
            df = df.join(doomed[name].withColumn("_gone", F.lit(True)), "id", "left")
        else:
            df = df.withColumn("_gone", F.lit(None).cast("boolean"))
        hit_any = F.lit(False)
        for fk in nulls:
            flag = f"_hit_{fk.column}"
            hits = doomed[fk.parent].select(F.col("id").alias(fk.column)).withColumn(
                flag, F.lit(True))
            df = df.join(hits, fk.column, "left")
            hit_any = hit_any | F.coalesce(F.col(flag), F.lit(False))
        gone = F.coalesce(F.col("_gone"), F.lit(False))
        marked = df.withColumn("_deleted", gone).withColumn("_nulled", ~gone & hit_any)
        cols = []
        for field in SCHEMAS[name].fields:
            c = F.col(field.name)
            for fk in nulls:
                if fk.column == field.name:
                    c = F.when(F.coalesce(F.col(f"_hit_{fk.column}"), F.lit(False)),
                               F.lit(None).cast(field.dataType)).otherwise(c)
            cols.append(c.alias(field.name))
        changed[name] = marked.select(*cols, *carry, "_deleted",
                                      (F.col("_deleted") | F.col("_nulled")).alias("_touched"))
        stats.append(marked.agg(
            F.lit(name).alias("table_name"),
            F.count(F.when(F.col("_deleted"), 1)).alias("rows_deleted"),
            F.count(F.when(F.col("_nulled"), 1)).alias("rows_nulled")))
    return changed, reduce(DataFrame.unionByName, stats)


def _file_key(path: str) -> tuple[str, str, str]:
    parts = urlparse(path)
    return parts.scheme or "file", parts.netloc, unquote(parts.path)


def delete_cascade(store: TableStore, table: str, condition: Column,
                   tables=FEED_TABLES) -> DataFrame:
    """Delete rows of ``table`` matching ``condition`` and everything that cascades.

    Doomed id sets are decided parents first and written to the store before
    their children are decided.  Changes are copy-on-write per file: only the
    files holding a deleted or changed row are rewritten, every other file of
    the table is kept as it is, and the manifest switches to the new file sets
    in one commit.  Returns per-table counts.
    """
    spark = store.spark
    frames = {}
    for name in SCHEMAS:
        df = store.read(name)
        source = F.col("_metadata.file_path") if store.locations(name) else F.lit(None)
        frames[name] = df.select("*", source.cast("string").alias("_file"))
    t = Tables(spark, None, frames)
    run = new_run_dir(spark, "delete")

    def materialize(name: str, ids: DataFrame) -> DataFrame:
        ids.write.parquet(f"{run}/doomed/{name}")
        return spark.read.parquet(f"{run}/doomed/{name}")

    doomed = doomed_rows(t, table, condition, tables, materialize)
    marked, stats = apply_delete(t, doomed, tables, carry=("_file",))
    stats.write.parquet(f"{run}/stats")
    for name, df in marked.items():
        # One path per touched file: bounded by the table's file count.
        touched = [r[0] for r in df.where("_touched").select("_file").distinct().collect()]
        if not touched:
            continue
        hit = {_file_key(f) for f in touched}
        kept = [f for f in store.read(name).inputFiles() if _file_key(f) not in hit]
        rewritten = (df.where(F.col("_file").isin(touched) & ~F.col("_deleted"))
                     .select(*SCHEMAS[name].names))
        store.set_locations(name, kept + [store.write_snapshot(name, rewritten)])
    store.commit()
    return spark.read.parquet(f"{run}/stats")


def delete_users(spark: SparkSession, source, user_ids=(1,)) -> DataFrame:
    """Delete users and what cascades from them: addresses, cards, orders and their
    lines; payments stay with references to deleted cards cleared."""
    store = TableStore(spark, new_run_dir(spark, "store"))
    store.seed_from(source, FEED_TABLES)
    stats = delete_cascade(store, "users", F.col("id").isin(list(user_ids)))
    names = ["users", "user_addresses", "user_cards", "delivery_orders",
             "orders_composition", "payments"]
    zero = spark.createDataFrame([(n, 0, 0) for n in names],
                                 "table_name string, rows_deleted long, rows_nulled long")
    return (zero.unionByName(stats).groupBy("table_name")
            .agg(F.sum("rows_deleted").cast("long").alias("rows_deleted"),
                 F.sum("rows_nulled").cast("long").alias("rows_nulled"))
            .where(F.col("table_name").isin(names)))


def delete_low_rated_couriers(spark: SparkSession, source, below=2.00) -> DataFrame:
    """Delete couriers rated below ``below`` (null ratings stay); their orders stay with
    the courier reference cleared.  Returns every order's id and courier_id."""
    store = TableStore(spark, new_run_dir(spark, "store"))
    store.seed_from(source, ("couriers", "delivery_orders"))
    delete_cascade(store, "couriers", F.col("rating") < F.lit(Decimal(str(below))),
                   tables=("couriers", "delivery_orders"))
    return store.read("delivery_orders").select("id", "courier_id")


DELETE_SET_NULL_SQL = """
SELECT o.id, CASE WHEN c.id IS NOT NULL THEN NULL ELSE o.courier_id END AS courier_id
FROM delivery_orders o LEFT JOIN couriers c ON c.id = o.courier_id AND c.rating < 2.00
"""


# ---------------------------------------------------------------- reset
def reset_store(store: TableStore, names=FEED_TABLES) -> DataFrame:
    """Empty tables while keeping each table's id high-water mark."""
    spark = store.spark
    for name in names:
        mark = store.read(name).agg(F.max("id")).first()[0]
        empty = spark.createDataFrame([], SCHEMAS[name])
        store.register(name, store.write_snapshot(name, empty), mark)
    store.commit()
    rows = [(n, store.high_water_mark(n)) for n in names]
    marks = spark.createDataFrame(rows, "table_name string, high_water_mark long")
    counts = reduce(DataFrame.unionByName, [
        store.read(n).agg(F.lit(n).alias("table_name"), F.count("*").alias("row_count"))
        for n in names])
    return counts.join(marks, "table_name").select("table_name", "row_count",
                                                    "high_water_mark")


def reset_tables(spark: SparkSession, source) -> DataFrame:
    """Empty all twelve tables of a store seeded from ``source``, keeping id marks."""
    store = TableStore(spark, new_run_dir(spark, "store"))
    store.seed_from(source, FEED_TABLES)
    store.commit()
    return reset_store(store)


# ---------------------------------------------------------------- ingest
def _reasons(df: DataFrame, table: str) -> DataFrame:
    """(id, reason) for rule violations of one table."""
    return column_violations(df, table).select(
        F.col("row_id").alias("id"),
        F.concat_ws(":", "rule", "column_name").alias("reason"))


OUTCOME = "ingest_outcome"


def _outcome_rows(spark: SparkSession, table_path: str, name: str, outcome: str,
                  with_reason: bool = False) -> DataFrame:
    """Rows of one ingest outcome ('accepted' or 'quarantined'); empty if none."""
    folder = f"{table_path}/{OUTCOME}={outcome}"
    schema = SCHEMAS[name]
    if with_reason:
        schema = T.StructType(schema.fields + [T.StructField("reason", T.StringType())])
    if not path_exists(spark, folder):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(folder)


def _feed_name(spark: SparkSession, source) -> str:
    """A name that stays the same while a folder's files do."""
    if isinstance(source, Tables):
        return "tables"
    states = [file_state(spark, f"{source.rstrip('/')}/{name}.parquet") for name in FEED_TABLES]
    return hashlib.sha256(repr((source, states)).encode()).hexdigest()[:16]


def ingest_tables(spark: SparkSession, source, store_root: str | None = None, feed: str | None = None) -> DataFrame:
    """Load the twelve raw tables into a validated store, quarantining bad rows.

    Copies of a row (same id) collapse to one.  A row is quarantined when it
    breaks a not-null or length rule, when a user's email repeats the email of
    a user with a smaller id, or when a non-null foreign key names no accepted
    parent; parents are decided first, so rejection cascades to children.

    Per table, the collapsed rows are staged once (copies dropped map-side),
    the checks read the staged rows and produce only (id, reason) pairs, and
    one pass writes every row under its outcome, ``accepted`` or
    ``quarantined`` (with its reasons).  The store takes up all accepted rows in one commit.

    Further feeds append to the same ``store_root``.  Their rows may refer to stored parents; rows whose
    id is stored already are copies, and a stored email is a duplicate whatever the ids.  ``feed`` names the
    delivery, by default after the files of ``source``: a rerun of the same feed skips what it has already
    written, so a restart loads no row twice and loses none.  Name it if ``source`` is a bundle of
    tables, as all unnamed bundles count as one feed.

    Returns per-table counts of this feed.
    """
    store_root = (store_root or new_run_dir(spark, "ingest")).rstrip("/")
    root = f"{store_root}/feeds/{feed or _feed_name(spark, source)}"
    store = TableStore(spark, store_root)
    raw = Tables.of(spark, source)
    fks = foreign_keys(FEED_TABLES)
    for name in parents_first(FEED_TABLES):
        table_path = f"{root}/tables/{name}"
        if path_exists(spark, f"{table_path}/_SUCCESS"):
            continue
        staged_path = f"{root}/staged/{name}"
        if not path_exists(spark, f"{staged_path}/_SUCCESS"):
            rows = raw[name].dropDuplicates(["id"])
            if store.locations(name):
                rows = rows.join(store.read(name).select("id"), "id", "left_anti")
            rows.select(*SCHEMAS[name].names).write.mode("overwrite").parquet(staged_path)
        rows = spark.read.schema(SCHEMAS[name]).parquet(staged_path)
        reasons = [_reasons(rows, name)]
        if name == "users":
            first = (rows.where(F.col("email").isNotNull()).groupBy("email")
                     .agg(F.min("id").alias("_first")))
            reasons.append(rows.join(first, "email")
                           .where(F.col("id") > F.col("_first"))
                           .select("id", F.lit("duplicate_email").alias("reason")))
            reasons.append(rows.join(store.read(name).select("email"), "email", "left_semi")
                           .select("id", F.lit("duplicate_email").alias("reason")))
        for fk in fks:
            if fk.child != name:
                continue
            parent = (_outcome_rows(spark, f"{root}/tables/{fk.parent}", fk.parent, "accepted")
                      .unionByName(store.read(fk.parent)).select(F.col("id").alias("_pid")))
            keys = rows.where(F.col(fk.column).isNotNull()).select(
                F.col(fk.column).alias("_pid")).distinct()
            missing = keys.join(parent, "_pid", "left_anti")
            reasons.append(rows.join(missing, rows[fk.column] == missing["_pid"], "left_semi")
                           .select("id", F.lit(f"orphan:{fk.column}").alias("reason")))
        rejected = (reduce(DataFrame.unionByName, reasons).groupBy("id")
                    .agg(F.concat_ws(";", F.sort_array(F.collect_set("reason")))
                         .alias("reason")))
        outcome = F.when(F.col("reason").isNull(), "accepted").otherwise("quarantined")
        (rows.join(rejected, "id", "left").withColumn(OUTCOME, outcome)
         .write.mode("overwrite").partitionBy(OUTCOME).parquet(table_path))
    stats = []
    for name in FEED_TABLES:
        table_path = f"{root}/tables/{name}"
        loaded = _outcome_rows(spark, table_path, name, "accepted")
        accepted = f"{table_path}/{OUTCOME}=accepted"
        if name not in store.entries():
            store.register(name, None)
        if path_exists(spark, accepted) and accepted not in store.locations(name):
            store.add_location(name, accepted, loaded.agg(F.max("id")).first()[0])
        staged = spark.read.parquet(f"{root}/staged/{name}")
        quarantined = _outcome_rows(spark, table_path, name, "quarantined", with_reason=True)
        stats.append(raw[name].agg(F.count("*").alias("rows_read")).select(
            F.lit(name).alias("table_name"), "rows_read",
            (F.col("rows_read") - staged.agg(F.count("*")).scalar()).alias("rows_collapsed"),
            quarantined.agg(F.count("*")).scalar().alias("rows_quarantined"),
            loaded.agg(F.count("*")).scalar().alias("rows_loaded")))
    store.commit()
    return reduce(DataFrame.unionByName, stats)


def quarantine(spark: SparkSession, store_root: str) -> DataFrame:
    """Rejected rows of all feeds of a store: table_name, id and reasons."""
    feeds = list_dir(spark, f"{store_root.rstrip('/')}/feeds")
    rejected = [spark.createDataFrame([], "table_name string, id long, reason string")]
    for name in FEED_TABLES:
        folders = [f for feed in feeds if path_exists(spark, f := f"{feed}/tables/{name}/{OUTCOME}=quarantined")]
        if folders:
            rejected.append(spark.read.schema("id long, reason string").parquet(*folders)
                            .select(F.lit(name).alias("table_name"), "id", "reason"))
    return reduce(DataFrame.unionByName, rejected)
