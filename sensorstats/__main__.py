"""Run one job from the command line and write its result.

    python -m sensorstats levels.level_share /data/airquality --out /results/level_share

On a cluster, submit this module's file with spark-submit and the same arguments.

The job is named as ``<module>.<function>`` of :mod:`sensorstats.plans` (for
example ``wind.wind_correlation_report``) or ``streaming.<function>``.  The
result is written as Parquet (or headerless CSV with ``--format csv``) to a
folder that must not exist yet; ``--show N`` prints the first rows instead.
``--set NAME=VALUE`` passes a parameter to the job, such as ``year=2018`` to a
profile or ``folder=/streams/quality`` to a streaming job that is to resume.
"""

from __future__ import annotations

import argparse
import importlib
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

PLAN_MODULES = ("levels", "profiles", "wind", "monitoring", "maps", "ingest", "report", "network")


def resolve(name: str) -> Callable[[SparkSession, str], DataFrame]:
    """The job function called ``<module>.<function>``."""
    module_name, _, function = name.partition(".")
    if module_name == "streaming":
        module = importlib.import_module("sensorstats.streaming.jobs")
    elif module_name in PLAN_MODULES:
        module = importlib.import_module(f"sensorstats.plans.{module_name}")
    else:
        raise SystemExit(f"unknown job module {module_name!r}; use one of {PLAN_MODULES + ('streaming',)}")
    job = getattr(module, function, None)
    if job is None or function.startswith("_") or not callable(job):
        raise SystemExit(f"unknown job {name!r}")
    return job


def parameters(settings: list[str]) -> dict[str, int | str]:
    """Job parameters from NAME=VALUE texts; whole numbers become integers."""
    pairs = (s.partition("=")[::2] for s in settings)
    return {name: int(value) if value.lstrip("-").isdigit() else value for name, value in pairs}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m sensorstats", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="job as <module>.<function>, e.g. levels.level_share")
    parser.add_argument("data_dir", help="folder holding the tables as <name>.parquet")
    parser.add_argument("--out", help="folder to write the result to (must not exist)")
    parser.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    parser.add_argument("--show", type=int, default=0, help="print this many rows instead of writing")
    parser.add_argument(
        "--set", action="append", default=[], metavar="NAME=VALUE", help="parameter of the job, e.g. year=2018"
    )
    args = parser.parse_args(argv)
    if not args.out and not args.show:
        parser.error("give --out or --show")
    job = resolve(args.job)
    spark = SparkSession.builder.appName(f"sensorstats {args.job}").getOrCreate()
    result = job(spark, args.data_dir, **parameters(args.set))
    if args.show:
        result.show(args.show, truncate=False)
        return 0
    writer = result.write.mode("errorifexists")
    if args.format == "csv":
        writer.csv(args.out, header=False)
    else:
        writer.parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
