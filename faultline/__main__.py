"""Run one job from the command line and write its result as Parquet (or show it).

    python -m faultline hourly_fail_report /data/plant --as-of "2025-03-05 21:00:00" --output /data/out/hourly
    python -m faultline report_history_backfill /data/plant --param output=/data/reports/history
    python -m faultline --list
"""

from __future__ import annotations

import argparse
import inspect
import sys

from faultline import jobs


def available_jobs() -> dict:
    return {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if fn.__module__ == jobs.__name__ and not name.startswith("_")
            and list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m faultline", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding the plant tables")
    parser.add_argument("--as-of", help="report instant in UTC, for jobs that take one")
    parser.add_argument("--param", action="append", default=[], help="extra keyword parameter NAME=VALUE")
    parser.add_argument("--output", help="write the result here as Parquet instead of showing it")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)

    registry = available_jobs()
    if args.list or not args.job:
        for name, fn in sorted(registry.items()):
            print(f"{name:40s} {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return 0
    if args.job not in registry or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data_dir")

    from faultline.session import local_session
    from pyspark.sql import SparkSession

    spark = SparkSession.getActiveSession() or local_session()
    kwargs = dict(p.split("=", 1) for p in args.param)
    if args.as_of:
        kwargs["as_of"] = args.as_of
    result = registry[args.job](spark, args.data_dir, **kwargs)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
