"""Command line: list the jobs, or run one over a source folder.

    python -m thali list
    python -m thali run kpi_summary /data/exports --show
    python -m thali run restaurant_pareto /data/exports --out /data/reports/pareto
    python -m thali slice /data/exports --by state "year(order_date) AS year" --where "price_inr > 100"
    python -m thali slice /data/star --stored-star --by state

Results are written as Parquet with ``--out`` or printed with ``--show``.
``spark.checkpoint.dir`` must be set (for example with spark-submit --conf).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import functions as F

from thali.operators.kpis import sliced_kpis
from thali.plans import (baskets, cleaning, incremental, landing, models, outlets, published, reports,
                         sketches, star, streams, withdrawal)
from thali.plans.context import clean_lines
from thali.plans.published import lines_for
from thali.session import build_session
from thali.sources.star_store import read_star

JOB_MODULES = (landing, cleaning, star, reports, outlets, baskets, sketches, incremental, streams, models,
               published, withdrawal)


def jobs() -> dict:
    """Every job: a public function of (spark, source_dir, ...) in the plan modules."""
    found = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            if list(inspect.signature(fn).parameters)[:2] == ["spark", "source_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="thali", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("source_dir")
    run.add_argument("--target", help="folder of a loading or streaming job to continue")
    cut = sub.add_parser("slice", help="the core KPIs per group of your choice")
    cut.add_argument("source_dir")
    cut.add_argument("--by", nargs="+", required=True, help="columns or SQL expressions of clean lines")
    cut.add_argument("--where", help="SQL condition on clean lines")
    cut.add_argument("--stored-star", action="store_true", help="source_dir holds a stored star, not exports")
    for command in (run, cut):
        command.add_argument("--out", help="write the result here as Parquet; the folder must be new")
        command.add_argument("--show", action="store_true", help="print the result")
    args = parser.parse_args(argv)
    available = jobs()
    if args.command == "list":
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().splitlines()
            print(f"{name:34s} {doc[0] if doc else ''}")
        return 0
    if args.command == "slice":
        spark = build_session()
        if args.stored_star:
            lines = lines_for(read_star(spark, args.source_dir), *args.by, args.where or "")
        else:
            lines = clean_lines(spark, args.source_dir)
        result = sliced_kpis(lines, [F.expr(e) for e in args.by], args.where)
    else:
        if args.job not in available:
            parser.error(f"unknown job {args.job!r}; see 'python -m thali list'")
        options = {"target": args.target} if args.target else {}
        if options and "target" not in inspect.signature(available[args.job]).parameters:
            parser.error(f"{args.job} keeps nothing between runs, so it takes no --target")
        result = available[args.job](build_session(), args.source_dir, **options)
    if args.out:
        result.write.parquet(args.out)
    if args.show or not args.out:
        result.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
