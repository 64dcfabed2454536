"""Run one job from the command line and write (or show) its result.

    python -m nimbus.run batch_device_averages /lake/weather --output /lake/out/averages
    python -m nimbus.run last_touch_attribution /lake/shop --show 20

The Spark session comes from the environment (``spark-submit`` settings or a local
default). The output is written with Spark, as Parquet unless ``--format`` says
otherwise, and an existing output is never replaced.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from nimbus.plans import attribution, history, tables, telemetry
from nimbus.streaming import attribution_refresh, averages, landing, windows

MODULES = (telemetry, history, tables, attribution, averages, landing, windows, attribution_refresh)


def find_job(name: str) -> Callable[..., DataFrame]:
    """The job function called ``name`` in the plans and streaming modules."""
    for module in MODULES:
        job = getattr(module, name, None)
        if callable(job) and getattr(job, "__module__", "") == module.__name__ and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, for example batch_device_averages")
    parser.add_argument("tables_dir", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--output", help="where to write the result (must not exist)")
    parser.add_argument("--format", default="parquet", help="output format (default parquet)")
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"nimbus-{args.job}").getOrCreate()
    result = find_job(args.job)(spark, args.tables_dir)
    if args.output:
        result.write.format(args.format).save(args.output)
    if args.show or not args.output:
        result.show(args.show or 20, truncate=False)


if __name__ == "__main__":
    main()
