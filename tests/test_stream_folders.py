"""Streams take up tables that arrive as folders of part files, as Spark writes them."""

import os
import tempfile

import pytest

from mealgrid.schema import FEED_TABLES
from mealgrid.sources.tables import Tables
from mealgrid.streaming import bestsellers, card_alerts, monthly_counts, order_lines
from tests.util import assert_same, duck, rows_of_duck, rows_of_spark

STREAMS = [
    (card_alerts.stream_card_alerts, card_alerts.STREAM_CARD_ALERTS_SQL),
    (bestsellers.stream_daily_bestsellers, bestsellers.STREAM_DAILY_BESTSELLERS_SQL),
    (monthly_counts.stream_monthly_order_counts, monthly_counts.STREAM_MONTHLY_ORDER_COUNTS_SQL),
    (order_lines.stream_ingest_order_lines, order_lines.STREAM_INGEST_ORDER_LINES_SQL),
]


@pytest.fixture(scope="module")
def folders(spark, data_dir):
    landing = tempfile.mkdtemp(prefix="mealgrid-folders-")
    tables = Tables(spark, os.path.join(data_dir, "sf0.01"))
    for name in FEED_TABLES:
        tables[name].repartition(3).write.parquet(f"{landing}/{name}.parquet")
    return landing


@pytest.mark.parametrize("run, sql", STREAMS)
def test_folders_of_part_files(spark, data_dir, folders, run, sql):
    assert_same(rows_of_spark(run(spark, folders)), rows_of_duck(duck(os.path.join(data_dir, "sf0.01")), sql))
