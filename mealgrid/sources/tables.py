"""Typed access to the marketplace tables.

A ``Tables`` bundle holds one lazily loaded DataFrame per table.  Tables are
read with their declared schema, never inferred; a stored file whose column
types differ from the declaration is rejected instead of being cast.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mealgrid.schema import FEED_TABLES, SCHEMAS


class SchemaMismatch(ValueError):
    """A stored table does not have the declared column names and types."""


def check_schema(name: str, found, declared=None) -> None:
    """Raise ``SchemaMismatch`` unless ``found`` has the declared columns and types."""
    declared = declared or SCHEMAS[name]
    got = {f.name: f.dataType for f in found.fields}
    for field in declared.fields:
        if field.name not in got:
            raise SchemaMismatch(f"{name}: column {field.name} is missing")
        if got[field.name] != field.dataType:
            raise SchemaMismatch(
                f"{name}.{field.name}: stored as {got[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )


NTZ = "spark.sql.parquet.inferTimestampNTZ.enabled"


def stored_schema(spark: SparkSession, location: str, every_file: bool = False) -> T.StructType:
    """Column types as the files have them, with zone-free timestamps told from zoned ones.

    One file's footer speaks for a folder unless ``every_file`` asks for all of them.
    """
    before = spark.conf.get(NTZ, "true")
    spark.conf.set(NTZ, "true")
    try:
        return spark.read.option("mergeSchema", every_file).parquet(location).schema
    except Exception as e:
        if "MERGE" in str(e):
            raise SchemaMismatch(f"{location}: its files differ in column types") from e
        raise
    finally:
        spark.conf.set(NTZ, before)


def file_state(spark: SparkSession, location: str) -> tuple | None:
    """Total size, number and time of the files at a location; None if there are none."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(location)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return None
    total = fs.getContentSummary(path)
    return total.getLength(), total.getFileCount(), fs.getFileStatus(path).getModificationTime()


# The state of a table's files when their schema was last read, and that schema.
_SEEN: dict[str, tuple[tuple, T.StructType]] = {}


def known_schema(spark: SparkSession, location: str) -> T.StructType:
    """``stored_schema``, remembered while the files stay the same."""
    now = file_state(spark, location)
    if now is None or location not in _SEEN or _SEEN[location][0] != now:
        _SEEN[location] = now, stored_schema(spark, location)
    return _SEEN[location][1]


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read ``{path}/{name}.parquet`` with its declared schema.

    The stored schema (from a Parquet footer) must equal the declaration, so a type
    change fails loudly rather than silently widening or truncating values.  Files are
    listed anew on every call, so ones added meanwhile are seen.
    """
    location = f"{path.rstrip('/')}/{name}.parquet"
    found = known_schema(spark, location)
    check_schema(name, found)
    extra = [f for f in found.fields if f.name not in SCHEMAS[name].names]
    return spark.read.schema(T.StructType(SCHEMAS[name].fields + extra)).parquet(location).select(*SCHEMAS[name].names)


def check_files(spark: SparkSession, path: str) -> None:
    """Raise ``SchemaMismatch`` if any file of any table has other columns or types."""
    for name in FEED_TABLES:
        check_schema(name, stored_schema(spark, f"{path.rstrip('/')}/{name}.parquet", every_file=True))


class Tables:
    """Bundle of the marketplace tables, loaded on first access.

    Build it from a folder of Parquet files with ``Tables(spark, path)`` or from
    DataFrames already in hand with ``Tables.of_frames``.
    """

    def __init__(self, spark: SparkSession, path: str | None = None,
                 frames: Mapping[str, DataFrame] | None = None):
        self.spark = spark
        self.path = path
        self._frames: dict[str, DataFrame] = dict(frames or {})

    @classmethod
    def of(cls, spark: SparkSession, source: "str | Tables") -> "Tables":
        return source if isinstance(source, Tables) else cls(spark, source)

    @classmethod
    def of_frames(cls, spark: SparkSession, **frames: DataFrame) -> "Tables":
        """Bundle in-memory frames; missing tables are empty with their schema."""
        full = {}
        for name, schema in SCHEMAS.items():
            df = frames.get(name)
            if df is None:
                df = spark.createDataFrame([], schema)
            else:
                df = df.select([F.col(f.name).cast(f.dataType) for f in schema.fields])
            full[name] = df
        return cls(spark, None, full)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.path is None:
                raise KeyError(name)
            self._frames[name] = read_table(self.spark, self.path, name)
        return self._frames[name]

    def replace(self, **frames: DataFrame) -> "Tables":
        """A new bundle with some tables swapped for other frames."""
        merged = dict(self._frames)
        merged.update(frames)
        return Tables(self.spark, self.path, merged)

    # Shorthand accessors used throughout the reports.
    users = property(lambda self: self["users"])
    user_addresses = property(lambda self: self["user_addresses"])
    user_cards = property(lambda self: self["user_cards"])
    couriers = property(lambda self: self["couriers"])
    payments = property(lambda self: self["payments"])
    orders = property(lambda self: self["delivery_orders"])
    lines_stored = property(lambda self: self["orders_composition"])
    suppliers = property(lambda self: self["suppliers"])
    dishes = property(lambda self: self["dishes"])
    commodities = property(lambda self: self["commodities"])
    categories = property(lambda self: self["categories"])
    category_links = property(lambda self: self["categories_to_targets"])

    @property
    def lines(self) -> DataFrame:
        """Order lines with replayed copies collapsed: one row per line id.

        Replays are verbatim copies of a line, so keeping one row per id is
        exact.  Copies are dropped map-side before the shuffle on ``id``, which
        then spreads evenly however hot a dish, an order or a copied line is.
        """
        if "_lines" not in self._frames:
            self._frames["_lines"] = self.lines_stored.dropDuplicates(["id"])
        return self._frames["_lines"]


def arriving(spark: SparkSession, landing: str, table: str, files_per_trigger: int) -> DataFrame:
    """Rows of one table as a stream, from what arrives in a landing folder.

    Everything named ``{table}*.parquet`` counts, single files as well as folders of part files.
    """
    return (spark.readStream.schema(SCHEMAS[table]).option("maxFilesPerTrigger", files_per_trigger)
            .parquet(f"{landing.rstrip('/')}/{table}*.parquet"))


def load_tables(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Typed scan of the twelve tables: one row per table with its stored row count.

    Every table is read with its declared schema (a type mismatch in any of its
    files raises ``SchemaMismatch``).  Counting uses no column data, so Parquet answers it
    from row-group metadata.
    """
    t = Tables.of(spark, source)
    if t.path is not None:
        check_files(spark, t.path)
    counts = [
        t[name].groupBy().count().select(F.lit(name).alias("table_name"),
                                         F.col("count").alias("row_count"))
        for name in FEED_TABLES
    ]
    out = counts[0]
    for df in counts[1:]:
        out = out.unionByName(df)
    return out


def scan_keys(spark: SparkSession, source: "str | Tables",
              table: str = "delivery_orders") -> DataFrame:
    """All ids of one table, one row per stored row, left distributed."""
    return Tables.of(spark, source)[table].select("id")


LOAD_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, COUNT(*) AS row_count FROM {name}" for name in FEED_TABLES)

SCAN_KEYS_SQL = "SELECT id FROM delivery_orders"
