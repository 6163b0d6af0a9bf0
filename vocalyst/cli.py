"""Command line: run one job over a folder of input tables and save or show its result.

    python -m vocalyst list
    python -m vocalyst run sales_icp_matrix --tables /data/tables --out /out/icp --format parquet
    python -m vocalyst run top_themes --tables /data/tables --show 20

Each job is a function ``(spark, tables_dir) -> DataFrame`` of a plan module; the
result is written with Spark's own writers (Parquet, or ``;`` CSV with a header).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from vocalyst.plans import chat, dashboard, epics, requests, retrieval, sales, survey, tickets, uploads
from vocalyst.streaming import jobs as streaming_jobs

_MODULES = (sales, dashboard, survey, tickets, epics, retrieval, chat, uploads, requests, streaming_jobs)


def available_jobs() -> dict[str, object]:
    """Every public ``(spark, tables_dir)`` function of the plan and streaming modules."""
    found = {}
    for module in _MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    """Parse the command line and list or run a job; returns the exit status."""
    parser = argparse.ArgumentParser(prog="vocalyst", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet inputs")
    run.add_argument("--out", help="output folder (replaced)")
    run.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    args = parser.parse_args(argv)

    jobs = available_jobs()
    if args.command == "list":
        for name, fn in jobs.items():
            print(f"{name:36s} {(inspect.getdoc(fn) or '').splitlines()[0] if inspect.getdoc(fn) else ''}")
        return 0
    if args.job not in jobs:
        print(f"unknown job {args.job!r}; see 'python -m vocalyst list'", file=sys.stderr)
        return 2

    from vocalyst.session import local_session

    spark = local_session() if not _active() else _active()
    result = jobs[args.job](spark, args.tables)
    if args.out:
        writer = result.write.mode("overwrite")
        if args.format == "csv":
            writer.option("sep", ";").option("header", "true").csv(args.out)
        else:
            writer.parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    return 0


def _active():
    from pyspark.sql import SparkSession

    return SparkSession.getActiveSession()
