"""Run a basketlab job by name: ``python -m basketlab JOB DATA_DIR [--show N] [--out PATH]``.

``JOB`` may be ``all``: every job runs in turn and writes its result to
``PATH/<job>`` (``--out`` is then required).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from basketlab.plans import baskets, customers, evaluation, features, histories, models, profiling, reports, sampling, stages, stats, visits
from basketlab.streaming import alerts, sessions
from basketlab.streaming import jobs as streaming_jobs
from basketlab.workspace import size_shuffle_partitions

MODULES = [stages, reports, profiling, sampling, baskets, features, evaluation, stats, models, histories, customers, visits, streaming_jobs, alerts, sessions]


def available_jobs() -> dict:
    """Public functions of the job modules that take ``(spark, data_dir)``."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            takes_inputs = [p.name for p in params[:2]] == ["spark", "data_dir"]
            if takes_inputs and all(p.default is not inspect.Parameter.empty for p in params[2:]):
                found[name] = fn
    return found


def write_result(result, path: str) -> None:
    """Write a job's result as Parquet to a new folder."""
    result.write.mode("errorifexists").parquet(path)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="basketlab", description=__doc__)
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding order_lines.parquet and products.parquet")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--out", help="write the result as Parquet to this new path")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        for name in sorted(jobs):
            doc = (inspect.getdoc(jobs[name]) or "").splitlines()
            print(f"{name:36s} {doc[0] if doc else ''}")
        return 0
    if (args.job not in jobs and args.job != "all") or not args.data_dir:
        parser.error(f"unknown job or missing data folder: {args.job}")
    if args.job == "all" and not args.out:
        parser.error("all needs --out, a folder for one table per job")
    spark = SparkSession.builder.appName(f"basketlab-{args.job}").getOrCreate()
    size_shuffle_partitions(spark, args.data_dir)
    if args.job == "all":
        for name in sorted(jobs):
            write_result(jobs[name](spark, args.data_dir), f"{args.out.rstrip('/')}/{name}")
            print(f"{name}: written")
        return 0
    result = jobs[args.job](spark, args.data_dir)
    if args.out:
        write_result(result, args.out)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.out and not args.show:
        print(f"{result.count()} rows")
    return 0


if __name__ == "__main__":
    sys.exit(main())
