"""Command line: run one job on a folder of input tables.

    python -m skytally list
    python -m skytally run airline_with_most_flights /data/flights --show 20
    python -m skytally run busiest_routes /data/flights --output /data/reports/busiest_routes

    python -m skytally refresh /landing/flight_feed /data/flights /data/zone

`run` prints rows with `--show` or writes Parquet with `--output`. Jobs that
store tables use the session's `spark.checkpoint.dir`. `refresh` is the
scheduled production run: it prints the newest snapshot's indicators.
"""

from __future__ import annotations

import argparse
import inspect

from skytally import jobs
from skytally.plans.pipeline import display
from skytally.sources import read_table
from skytally.streaming.scheduled_refresh import ScheduledRefresh


def _catalogue() -> dict:
    out = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters.values())
        names = [p.name for p in params]
        rest_optional = all(p.default is not inspect.Parameter.empty for p in params[2:])
        if names[:2] == ["spark", "tables_dir"] and rest_optional:
            out[name] = fn
    return out


def _refresh(landing: str, tables_dir: str, root: str) -> int:
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName("skytally-refresh").getOrCreate()
    lookups = (read_table(spark, tables_dir, name) for name in ("flight_details", "airports"))
    job = ScheduledRefresh(spark, landing, *lookups, root)
    job.run_available()
    display(spark, job.store).show(truncate=False)
    return 0


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="skytally")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("tables_dir")
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    run.add_argument("--output", help="write the result as Parquet to this folder")
    refresh = sub.add_parser("refresh", help="take newly landed feed files and update the indicators; for a scheduler")
    refresh.add_argument("landing", help="folder of Parquet files with feed rows")
    refresh.add_argument("tables_dir", help="folder holding flight_details and airports")
    refresh.add_argument("root", help="folder of the raw zone, indicators and progress; the same for every run")
    args = parser.parse_args(argv)
    if args.command == "refresh":
        return _refresh(args.landing, args.tables_dir, args.root)
    catalogue = _catalogue()
    if args.command == "list":
        for name, fn in sorted(catalogue.items()):
            doc = (inspect.getdoc(fn) or "").split("\n")[0]
            print(f"{name:58s} {doc}")
        return 0
    if args.job not in catalogue:
        parser.error(f"unknown job {args.job!r}; see `python -m skytally list`")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"skytally-{args.job}").getOrCreate()
    df = catalogue[args.job](spark, args.tables_dir)
    if args.output:
        df.write.mode("overwrite").parquet(args.output)
    if args.show or not args.output:
        df.show(args.show or 20, truncate=False)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
