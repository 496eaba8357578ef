"""Copy tables to a relational database over JDBC and read them back.

Writes go in batches from every partition in parallel; reads are split into
``id`` ranges so each task fetches one slice.  The caller supplies the JDBC URL
and driver of a real database.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mealgrid.schema import FEED_TABLES, SCHEMAS
from mealgrid.sources.tables import Tables


def write_jdbc(df: DataFrame, url: str, table: str, driver: str | None = None,
               batch_size: int = 10000, mode: str = "overwrite") -> None:
    writer = (df.write.format("jdbc").option("url", url).option("dbtable", table)
              .option("batchsize", batch_size).mode(mode))
    if driver:
        writer = writer.option("driver", driver)
    writer.save()


def read_jdbc(spark: SparkSession, url: str, table: str, lower: int, upper: int,
              partitions: int, driver: str | None = None) -> DataFrame:
    """Read a table split into ``partitions`` id ranges between ``lower`` and ``upper``."""
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
              .option("partitionColumn", "id").option("lowerBound", lower)
              .option("upperBound", upper).option("numPartitions", partitions))
    if driver:
        reader = reader.option("driver", driver)
    df = reader.load()
    schema = SCHEMAS.get(table)
    if schema is None:
        return df
    return df.select([F.col(f.name).cast(f.dataType) for f in schema.fields])


def export_tables(spark: SparkSession, source, url: str, driver: str | None = None,
                  partitions: int = 8, names=FEED_TABLES) -> dict[str, DataFrame]:
    """Copy tables to the database and return them as read back, partitioned on id."""
    t = Tables.of(spark, source)
    back = {}
    for name in names:
        df = t[name]
        write_jdbc(df, url, name, driver)
        lo, hi = df.agg(F.min("id"), F.max("id")).first()
        back[name] = read_jdbc(spark, url, name, lo or 0, (hi or 0) + 1, partitions, driver)
    return back
