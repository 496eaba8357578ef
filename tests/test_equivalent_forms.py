"""Reports that must equal a differently written form of the same question."""

import os

import pytest
from pyspark.sql import functions as F
from mealgrid.plans import menu as M
from mealgrid.sources.tables import Tables
from tests.util import rows_of_spark, same_bag

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_stale_dishes_intended_is_a_subtraction(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    t = Tables(spark, path)
    recent = t.orders.where(F.col("timestamp") >= F.lit("2024-12-24 00:00:00").cast("timestamp_ntz"))
    named = (t.lines_stored.join(recent.select(F.col("id").alias("order_id")), "order_id")
             .select(F.col("dish_id").alias("id")))
    mine = t.dishes.where("supplier_id = 1")
    expected = mine.subtract(mine.join(named, "id", "left_semi"))
    assert same_bag(rows_of_spark(M.stale_dishes_intended(spark, path)), rows_of_spark(expected))
