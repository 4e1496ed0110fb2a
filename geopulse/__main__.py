"""Run one job from the command line.

    python -m geopulse JOB TABLES_DIR [--warehouse PATH] [--show N] [--output PATH]

JOB is a job name (``python -m geopulse --list`` prints them), TABLES_DIR the
folder holding the input tables as ``<name>.parquet``. Jobs that write tables
use ``--warehouse`` as their root, or a new folder under the session's
``spark.checkpoint.dir``. The result is shown, or written as Parquet to
``--output``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from geopulse.plans import audits, dashboard, erasure, exports, fleet, ingest, layers, tracking
from geopulse.session import configured
from geopulse.sources.warehouse import Warehouse
from geopulse.streaming import jobs as streams

MODULES = (layers, fleet, ingest, exports, dashboard, tracking, audits, erasure, streams)


def available_jobs() -> dict:
    """Every public function of the job modules that takes (spark, tables_dir)."""
    jobs = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    """Parse the arguments, run the job and show or write its result."""
    parser = argparse.ArgumentParser(prog="geopulse", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--warehouse")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--output")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(jobs)))
        return 0
    if args.job not in jobs or not args.tables_dir:
        parser.error(f"unknown job or missing tables folder: {args.job}")
    spark = configured(SparkSession.builder.appName(f"geopulse-{args.job}"))
    fn = jobs[args.job]
    kwargs = {}
    if args.warehouse and "warehouse" in inspect.signature(fn).parameters:
        kwargs["warehouse"] = Warehouse(spark, args.warehouse)
    result = fn(spark, args.tables_dir, **kwargs)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
