"""Reading the corpus tables and keeping intermediate tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mealgrid.session import new_run_dir, shuffles_deleted

# What separates words: space, and the control characters from tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a corpus folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


# Folders written by ``stored`` since ``discard`` was last called for them.
_written: list[str] = []


def discard(spark: SparkSession, paths: list[str]) -> None:
    """Delete intermediate tables that ``stored`` wrote in this run; other paths are left alone."""
    for path in set(paths) & set(_written):
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
        _written.remove(path)


def written() -> list[str]:
    """The intermediate tables of this run that haven't been discarded."""
    return list(_written)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Later steps then start from files that outlive any executor, and Spark knows
    the table's true size when it chooses join strategies.  Such tables often hold whole
    texts, which take a third less disk with zstd than with Spark's default.
    """
    path = new_run_dir(df.sparkSession, purpose)
    with shuffles_deleted(df.sparkSession):
        df.write.option("compression", "zstd").parquet(path)
    _written.append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sampled(df: DataFrame, key: str, most: int) -> DataFrame:
    """About ``most`` rows, or all if there are fewer, chosen by a hash of ``key``.

    Every partition keeps its own share of them, so what is collected afterwards doesn't
    grow with the number of partitions, as it would with a limit.
    """
    count = df.count()
    place = F.shiftrightunsigned(F.xxhash64(key), 11) / float(1 << 53)
    return df if count <= most else df.where(place < most / count)
