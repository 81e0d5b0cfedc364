"""Command line: run a job over a folder of tables, or run the streaming chain.

    python -m netgauge job history.daily_summary --tables /data/tables --out /data/reports/daily
    python -m netgauge pipeline --landing /landing --namespace net --checkpoints /shared/cp/net

``job`` takes ``<module>.<function>`` from :mod:`netgauge.plans` and writes
the result as Parquet.  ``pipeline`` starts the four streaming queries and
runs until any of them ends.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

from netgauge.streaming import start_pipeline

_PLAN_MODULES = ("dashboard", "history", "ingest", "quality", "spells", "streams")


def _job(name: str):
    module, _, func = name.partition(".")
    if module not in _PLAN_MODULES or not func:
        raise SystemExit(f"unknown job {name!r}; use <module>.<function>, module one of {_PLAN_MODULES}")
    return getattr(importlib.import_module(f"netgauge.plans.{module}"), func)


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="netgauge")
    sub = parser.add_subparsers(dest="command", required=True)
    job = sub.add_parser("job", help="run one job and write its result as Parquet")
    job.add_argument("name")
    job.add_argument("--tables", required=True)
    job.add_argument("--out", required=True)
    job.add_argument("--mode", default="errorifexists")
    job.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="a further argument of the job")
    pipe = sub.add_parser("pipeline", help="run the streaming chain until a query ends")
    pipe.add_argument("--landing", required=True)
    pipe.add_argument("--namespace", required=True)
    pipe.add_argument("--checkpoints", required=True)
    pipe.add_argument("--as-of", default=None, help="fixed reporting instant; default: now")
    pipe.add_argument("--delete-consumed", action="store_true")
    pipe.add_argument("--max-files", type=int, default=None, help="files a micro-batch takes at most")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("netgauge").getOrCreate()
    if args.command == "job":
        _job(args.name)(spark, args.tables, **dict(pair.split("=", 1) for pair in args.set)).write.mode(args.mode).parquet(args.out)
        return
    ns = args.namespace
    tables = {"raw": f"{ns}.raw_logs", "curated": f"{ns}.curated_logs",
              "recent": f"{ns}.last_hour_logs", "weekday": f"{ns}.day_of_week"}
    start_pipeline(spark, args.landing, tables, args.checkpoints, as_of=args.as_of,
                   delete_consumed=args.delete_consumed, max_files_per_trigger=args.max_files)
    spark.streams.awaitAnyTermination()


if __name__ == "__main__":
    main()
