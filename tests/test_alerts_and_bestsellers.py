"""The two streams give the same final result however their input arrives, also across a stop."""

import os
import random
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from mealgrid.sources.tables import Tables
from mealgrid.streaming import bestsellers, card_alerts
from tests.util import assert_same, duck, rows_of_duck, rows_of_spark

STREAMS = {
    "alerts": (card_alerts.stream_card_alerts, card_alerts.STREAM_CARD_ALERTS_SQL),
    "bestsellers": (bestsellers.stream_daily_bestsellers, bestsellers.STREAM_DAILY_BESTSELLERS_SQL)}


@pytest.mark.parametrize("stream", STREAMS)
def test_matches_sql(spark, data_dir, stream):
    run, sql = STREAMS[stream]
    path = os.path.join(data_dir, "odd")
    assert_same(rows_of_spark(run(spark, path)), rows_of_duck(duck(path), sql))


def shuffled_parts(path, name, parts, seed):
    table = pq.read_table(os.path.join(path, f"{name}.parquet"))
    order = list(range(table.num_rows))
    random.Random(seed).shuffle(order)
    return [table.take(pa.array(order[i::parts])) for i in range(parts)]


def test_alerts_from_late_files(spark, data_dir):
    path = os.path.join(data_dir, "sf0.01")
    landing, root = tempfile.mkdtemp(prefix="mealgrid-landing-"), tempfile.mkdtemp(prefix="mealgrid-alerts-")
    for i, part in enumerate(shuffled_parts(path, "payments", 4, 1)):
        pq.write_table(part, f"{landing}/payments-{i}.parquet")
        if i in (1, 3):  # The stream stops in between and goes on from its checkpoint.
            card_alerts.start_card_alerts(spark, landing, root, f"{root}/_checkpoint", files_per_trigger=1).awaitTermination()
    pq.write_table(part, f"{landing}/payments-again.parquet")  # A file sent twice.
    got = rows_of_spark(card_alerts.stream_card_alerts(spark, landing, root))
    assert_same(got, rows_of_duck(duck(path), card_alerts.STREAM_CARD_ALERTS_SQL))
    assert got


def test_repeated_batch_changes_nothing(spark, data_dir):
    """A batch that was written but not yet noted as done runs again after a stop."""
    payments = Tables(spark, os.path.join(data_dir, "sf0.01")).payments
    root = tempfile.mkdtemp(prefix="mealgrid-alerts-")
    write = card_alerts._write_alerts(root, 3, 72)
    halves = [payments.where(f"id % 2 = {i}") for i in (0, 1)]
    write(halves[0], 0)
    write(halves[1], 1)
    once = rows_of_spark(card_alerts.read_card_alerts(spark, root))
    write(halves[1], 1)
    assert_same(rows_of_spark(card_alerts.read_card_alerts(spark, root)), once)


def test_bestsellers_with_lines_before_orders(spark, data_dir):
    path = os.path.join(data_dir, "sf0.01")
    landing, root = tempfile.mkdtemp(prefix="mealgrid-landing-"), tempfile.mkdtemp(prefix="mealgrid-best-")
    lines, orders = (shuffled_parts(path, n, 2, 2) for n in ("orders_composition", "delivery_orders"))
    for step in ([("orders_composition-0", lines[0])], [("delivery_orders-0", orders[0]), ("orders_composition-1", lines[1])],
                 [("delivery_orders-1", orders[1]), ("orders_composition-2", lines[0])]):
        for name, part in step:
            pq.write_table(part, f"{landing}/{name}.parquet")
        bestsellers.start_bestsellers(spark, landing, f"{root}/units", f"{root}/_checkpoint", 1).awaitTermination()
    got = rows_of_spark(bestsellers.read_bestsellers(spark, f"{root}/units", Tables(spark, path).dishes))
    assert_same(got, rows_of_duck(duck(path), bestsellers.STREAM_DAILY_BESTSELLERS_SQL))
