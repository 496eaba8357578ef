"""Command line: run one report or job and write its result.

    python -m mealgrid list
    python -m mealgrid run top_spenders --source /data/marketplace --out /out/top \\
        --param k=10
    spark-submit --master yarn -m mealgrid run customer_profile --source ... --out ...

Parameters are passed as ``name=value``; integers and ISO dates are recognised.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from pyspark.sql import SparkSession

from mealgrid.operators import accounts, approx, facts, integrity, maintenance, masking
from mealgrid.plans import customers, discounts, menu, orders, recommend, suppliers
from mealgrid.session import configure
from mealgrid.sources import catalog, layout, tables
from mealgrid.streaming import monthly_counts, order_lines
from mealgrid.synth import generate

MODULES = (customers, suppliers, menu, orders, recommend, discounts, accounts, approx, facts, integrity,
           maintenance, masking, tables, catalog, layout, order_lines, monthly_counts, generate)


def jobs() -> dict:
    """Every public function of the form ``f(spark, source, ...)``."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "source"]:
                found[name] = fn
    return found


def _value(text: str):
    for parse in (int, float, dt.date.fromisoformat):
        try:
            return parse(text)
        except ValueError:
            pass
    return text


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="mealgrid")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("job")
    run.add_argument("--source", required=True)
    run.add_argument("--out", required=True)
    run.add_argument("--format", default="parquet")
    run.add_argument("--param", action="append", default=[])
    args = parser.parse_args(argv)
    registry = jobs()
    if args.command == "list":
        for name in sorted(registry):
            doc = (registry[name].__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    params = dict(p.split("=", 1) for p in args.param)
    spark = configure(SparkSession.builder.appName(f"mealgrid-{args.job}").getOrCreate())
    df = registry[args.job](spark, args.source, **{k: _value(v) for k, v in params.items()})
    df.write.mode("overwrite").format(args.format).save(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
