"""A folder of Parquet tables with snapshots and id high-water marks.

Parquet files are immutable, so a delete or reset writes a new snapshot of the
changed tables and leaves the previous one untouched, while an append writes
only the new batch as one more folder of its table.  A small manifest maps each
table to its current folders and records the largest id the table ever held,
so id assignment continues above it after deletes or a reset.  The manifest
holds one row per table and is the only thing the driver reads back; writing a
new manifest version is what makes a change visible.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mealgrid.schema import SCHEMAS
from mealgrid.sources.tables import Tables

MANIFEST_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("locations", T.ArrayType(T.StringType())),
    T.StructField("high_water_mark", T.LongType()),
])


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, asked of the cluster's file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Full paths of the entries of a folder; empty when it does not exist."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return [str(st.getPath().toString()) for st in fs.listStatus(hpath)]


class TableStore:
    """Snapshots of the marketplace tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._entries: dict[str, tuple[tuple[str, ...], int | None]] | None = None

    # -- manifest -------------------------------------------------------
    def _versions(self) -> str:
        return f"{self.root}/_manifest"

    def _current_version(self) -> str | None:
        """Newest completely written manifest version (names sort by write time)."""
        done = [p for p in list_dir(self.spark, self._versions())
                if path_exists(self.spark, f"{p}/_SUCCESS")]
        return max(done) if done else None

    def entries(self) -> dict[str, tuple[tuple[str, ...], int | None]]:
        if self._entries is None:
            self._entries = {}
            current = self._current_version()
            if current is not None:
                rows = self.spark.read.schema(MANIFEST_SCHEMA).parquet(current).collect()
                self._entries = {r.table_name: (tuple(r.locations or ()), r.high_water_mark)
                                 for r in rows}
        return self._entries

    def _save(self) -> None:
        # Each commit writes a new manifest version; readers take the newest one
        # that finished, so a stop during a commit leaves the previous state.
        rows = [(n, list(locs), mark) for n, (locs, mark) in sorted(self.entries().items())]
        version = f"{self._versions()}/v-{time.time_ns():020d}"
        self.spark.createDataFrame(rows, MANIFEST_SCHEMA).coalesce(1).write.parquet(version)

    # -- tables ---------------------------------------------------------
    def _mark(self, name: str, mark: int | None) -> int | None:
        marks = [m for m in (self.high_water_mark(name), mark) if m is not None]
        return max(marks) if marks else None

    def register(self, name: str, location: str | None, mark: int | None = None) -> None:
        """Make ``location`` the whole table (or an empty table when None) on commit."""
        locations = (location,) if location else ()
        self.entries()[name] = (locations, self._mark(name, mark))

    def add_location(self, name: str, location: str, mark: int | None = None) -> None:
        """Add a folder of new rows to a table on commit; stored folders stay as they are."""
        self.entries()[name] = (self.locations(name) + (location,), self._mark(name, mark))

    def set_locations(self, name: str, locations: list[str]) -> None:
        """Make these files or folders the whole table on commit; the mark is kept."""
        self.entries()[name] = (tuple(locations), self.high_water_mark(name))

    def locations(self, name: str) -> tuple[str, ...]:
        return self.entries().get(name, ((), None))[0]

    def commit(self) -> None:
        self._save()

    def read(self, name: str) -> DataFrame:
        locations = self.locations(name)
        if not locations:
            return self.spark.createDataFrame([], SCHEMAS[name])
        return self.spark.read.schema(SCHEMAS[name]).parquet(*locations)

    def tables(self) -> Tables:
        return Tables(self.spark, None, {n: self.read(n) for n in SCHEMAS})

    def high_water_mark(self, name: str) -> int | None:
        return self.entries().get(name, ((), None))[1]

    def new_location(self, name: str) -> str:
        return f"{self.root}/{name}/snapshot-{uuid.uuid4().hex[:12]}"

    def write_snapshot(self, name: str, df: DataFrame) -> str:
        """Write a full new snapshot of one table; the manifest changes on commit."""
        location = self.new_location(name)
        schema = SCHEMAS[name]
        df.select([F.col(f.name).cast(f.dataType) for f in schema.fields]).write.parquet(location)
        return location

    def seed_from(self, source: str | Tables, names) -> None:
        """Point the store at existing table files without copying them."""
        for name in names:
            if isinstance(source, Tables):
                location = self.write_snapshot(name, source[name])
            else:
                location = f"{source.rstrip('/')}/{name}.parquet"
            mark = self.spark.read.schema(SCHEMAS[name]).parquet(location).agg(
                F.max("id")).first()[0]
            self.register(name, location, mark)
