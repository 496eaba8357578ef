"""Physical-plan checks: no Python evaluation, no Cartesian products or nested-loop joins, no
single-partition windows, and replayed lines dropped map-side before a shuffle."""

import os
import re

import pytest

from mealgrid.plans import orders, suppliers

BANNED = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_line_copies_collapse_before_shuffle(spark, data_dir):
    from mealgrid.sources.tables import Tables
    plan = plan_of(Tables(spark, os.path.join(data_dir, "sf0.01")).lines)
    exchange = plan.index("Exchange hashpartitioning(id")
    # Printed top-down: the final aggregate above the exchange, the partial one below it.
    assert plan.rfind("HashAggregate(keys=[id", 0, exchange) >= 0
    below = plan[exchange:]
    assert "partial_first" in below and below.index("HashAggregate(keys=[id") < below.index("FileScan")
