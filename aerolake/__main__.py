"""Command line: run one job over a folder of landed tables.

    python -m aerolake --list
    python -m aerolake route_summary /data/landed --show 20
    python -m aerolake build_flights /data/landed --out /lake/silver
    python -m aerolake delay_histogram /data/landed --write /lake/gold/delay_histogram

Under ``spark-submit`` the session takes the cluster's settings; run directly,
it starts a local session. Results are shown, or written as Parquet with
``--write``; nothing larger than the shown rows comes back to the driver.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from contextlib import nullcontext

from pyspark.sql import SparkSession

from aerolake import jobs


def available_jobs() -> dict[str, object]:
    """Every public job function: its first two parameters are the session and the source folder."""
    found = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] in (["spark", "source_dir"], ["spark", "landing_dir"], ["spark", "path"]):
            found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="aerolake", description="Run one aerolake job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("source", nargs="?", help="folder of landed tables, or landed files for file jobs")
    parser.add_argument("--out", help="folder for the tables a job stores")
    parser.add_argument("--flights", help="read clean flights from this stored table instead of parsing the extracts")
    parser.add_argument("--write", help="write the result as Parquet to this path (replacing it)")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)

    registry = available_jobs()
    if args.list or not args.job:
        for name, fn in sorted(registry.items()):
            doc = (inspect.getdoc(fn) or "").splitlines()
            print(f"{name:40s} {doc[0] if doc else ''}")
        return 0
    if args.job not in registry or not args.source:
        parser.error(f"unknown job or missing source: {args.job}")
    fn = registry[args.job]
    spark = SparkSession.builder.appName(f"aerolake-{args.job}").getOrCreate()
    kwargs = {}
    if args.out and "out_dir" in inspect.signature(fn).parameters:
        kwargs["out_dir"] = args.out
    with jobs.stored_flights(args.flights) if args.flights else nullcontext():
        result = fn(spark, args.source, **kwargs)
    if args.write:
        result.write.mode("overwrite").parquet(args.write)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
