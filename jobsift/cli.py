"""Command line: run one job over a table folder and save its result.

    python -m jobsift daily_job_run /data/jobs --save /data/out/tracker_rows
    python -m jobsift --list
"""

from __future__ import annotations

import argparse
import inspect

from jobsift.plans import (
    capture_queries,
    coverage_queries,
    detail_queries,
    graph_queries,
    listing_queries,
    runs,
    screening_queries,
    sighting_queries,
    tracker_queries,
    vocab_queries,
)
from jobsift.streaming import ingest
from jobsift.streaming import jobs as streams

MODULES = [
    listing_queries, sighting_queries, capture_queries, coverage_queries, detail_queries, vocab_queries, graph_queries,
    tracker_queries, screening_queries, runs, streams, ingest,
]


def jobs() -> dict:
    """Every public job function taking (spark, root), by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"] and all(
                p.default is not inspect.Parameter.empty for p in list(inspect.signature(fn).parameters.values())[2:]
            ):
                found[name] = fn
    return found


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="jobsift", description="Run a jobsift job over a folder of input tables.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("root", nargs="?", help="folder holding the input tables")
    parser.add_argument("--save", help="write the result here as Parquet (default: show 20 rows)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    table = jobs()
    if args.list or not args.job:
        for name in sorted(table):
            print(f"{name}: {(table[name].__doc__ or '').strip().splitlines()[0]}")
        return
    if args.job not in table or not args.root:
        parser.error(f"unknown job {args.job!r} or missing table folder")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"jobsift-{args.job}").getOrCreate()
    result = table[args.job](spark, args.root)
    if args.save:
        result.write.mode("errorifexists").parquet(args.save)
    else:
        result.show(20, truncate=60)


if __name__ == "__main__":
    main()
