"""Tasks get small shares of files and shuffles, whatever the session had before."""

import os
import time

import pytest

from mealgrid.llm import tables
from mealgrid.operators import common
from mealgrid.session import configure


def test_tasks_get_small_shares(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "128m")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64m")
    configure(session)
    assert session.conf.get("spark.sql.files.maxPartitionBytes") == "16m"
    assert session.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == "8m"


@pytest.mark.parametrize("stored", [common.stored, tables.stored])
def test_intermediate_tables_leave_no_shuffle_files(spark, stored):
    folders = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()
    shuffles = lambda: {f for top in folders for _, _, files in os.walk(top) for f in files if f.startswith("shuffle_")}
    before = shuffles()
    numbers = stored(spark.range(1000).repartition(7), "numbers")
    deadline = time.time() + 20
    while shuffles() - before and time.time() < deadline:
        time.sleep(0.2)
    assert shuffles() <= before
    assert numbers.count() == 1000
