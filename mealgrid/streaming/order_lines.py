"""Streaming load of order lines from arriving Parquet files.

New files (or folders of part files) matching ``orders_composition*.parquet`` in a
landing folder are read as a stream.  Replayed lines (same id, verbatim copies) are dropped in two
steps: each input partition first keeps one row per id (so a line replayed a
million times sends at most one copy per partition through the shuffle), then a
streaming deduplication keyed by id drops what earlier batches and other
partitions already delivered.  Its state holds every line id ever seen, so it
lives in the RocksDB state store (on local disk with checkpointed changelogs)
rather than on the executor heap.  The Parquet file sink commits each
micro-batch atomically through its metadata log, and the checkpoint records
source offsets, so a restart after a stop resumes where it left off: no line is
lost and none is written twice.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from mealgrid.schema import SCHEMAS
from mealgrid.session import new_run_dir
from mealgrid.sources.tables import arriving

STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def first_row_per_id(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the first row of each ``id`` within one partition, in arrival order.

    Each Arrow batch is collapsed by id in Arrow's hash aggregation; only the
    batch's distinct ids are checked against the ids the partition has already
    passed on.  A null id is one key, as in ``dropDuplicates``.
    """
    seen: set = set()
    for batch in batches:
        if batch.num_rows == 0:
            continue
        table = pa.Table.from_batches([batch])
        table = table.append_column("_row", pa.array(range(batch.num_rows), pa.int64()))
        firsts = table.group_by("id", use_threads=False).aggregate([("_row", "min")])
        keep = []
        for key, row in zip(firsts.column("id").to_pylist(),
                            firsts.column("_row_min").to_pylist()):
            if key not in seen:
                seen.add(key)
                keep.append(row)
        if keep:
            keep.sort()
            yield batch.take(pa.array(keep, pa.int64()))


def start_line_ingest(spark: SparkSession, landing: str, sink: str, checkpoint: str,
                      files_per_trigger: int = 100,
                      state_store: str | None = ROCKSDB_STATE_STORE):
    """Start the ingest query; it processes what has arrived and then stops.

    ``state_store`` is the state store provider for this query only (the
    session's setting is restored once the query has started); ``None`` keeps
    the session's provider.  A restarted query keeps the provider recorded in
    its checkpoint.
    """
    schema = SCHEMAS["orders_composition"]
    lines = arriving(spark, landing, "orders_composition", files_per_trigger)
    unique = lines.mapInArrow(first_row_per_id, schema).dropDuplicates(["id"])
    writer = (unique.writeStream.format("parquet")
              .option("path", sink).option("checkpointLocation", checkpoint)
              .outputMode("append").trigger(availableNow=True))
    if state_store is None:
        return writer.start()
    previous = spark.conf.get(STATE_STORE_CONF)
    spark.conf.set(STATE_STORE_CONF, state_store)
    try:
        return writer.start()
    finally:
        spark.conf.set(STATE_STORE_CONF, previous)


def read_lines(spark: SparkSession, sink: str) -> DataFrame:
    """The line table as committed by the sink (uncommitted files are ignored)."""
    return spark.read.schema(SCHEMAS["orders_composition"]).parquet(sink)


def stream_ingest_order_lines(spark: SparkSession, source: str, root: str | None = None) -> DataFrame:
    """Run the line ingest over ``source`` until caught up; return the written table."""
    root = root or new_run_dir(spark, "line-stream")
    query = start_line_ingest(spark, source, f"{root}/orders_composition", f"{root}/_checkpoint")
    query.awaitTermination()
    return read_lines(spark, f"{root}/orders_composition")


STREAM_INGEST_ORDER_LINES_SQL = "SELECT DISTINCT * FROM orders_composition"
