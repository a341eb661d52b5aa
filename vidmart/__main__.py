"""Command line: run a vidmart job over a folder of landed tables.

    python -m vidmart refresh /path/to/landed --root /shared/vidmart-prod
    python -m vidmart fetch|load|clean|warehouse|marts /path/to/landed --root /shared/vidmart-prod
    python -m vidmart export|sync /path/to/landed --root /shared/vidmart-prod --database jdbc:... --property driver=...
    python -m vidmart <job> /path/to/landed [--show 20]

``refresh`` runs the full refresh into ``--root`` (stage, raw, clean,
warehouse, marts and checkpoints live there and persist between runs, so a
second refresh only adds what is new; the first run seeds raw from the landed
``video_observations``).  The five tasks of a refresh also run one by one over
the same ``--root``, and ``export`` replaces the star tables of a database with
those of the store.  Any other name runs that job from
``vidmart.jobs`` and prints its first rows.  The Spark session comes from the
environment (``spark-submit`` or a local default).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from vidmart import jobs
from vidmart.plans import refresh as refresh_plan
from vidmart.plans.landed import Landed
from vidmart.plans.star_database import reload_star_database
from vidmart.plans.star_sync import sync_star_database
from vidmart.plans.warehouse import read_mart, read_star
from vidmart.session import use_utc


TASKS = {
    "fetch": lambda spark, landed, layout: refresh_plan.fetch_task(spark, Landed.read(spark, landed), layout),
    "load": lambda spark, landed, layout: refresh_plan.load_task(spark, f"{landed}/stage_lines.parquet", layout),
    "clean": lambda spark, landed, layout: refresh_plan.clean_task(spark, layout),
    "warehouse": lambda spark, landed, layout: refresh_plan.warehouse_task(spark, layout),
    "marts": lambda spark, landed, layout: refresh_plan.marts_task(spark, layout),
}


EXPORTS = {"export": reload_star_database, "sync": sync_star_database}


def _job_names() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if not name.startswith("_") and fn.__module__ == jobs.__name__)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="vidmart", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", choices=["refresh", *TASKS, *EXPORTS] + _job_names())
    parser.add_argument("landed", help="folder holding <table>.parquet landed tables")
    parser.add_argument("--root", help="refresh, its tasks, export and sync: folder for the lake, warehouse and marts")
    parser.add_argument("--database", help="export and sync: JDBC address of the database")
    parser.add_argument("--property", action="append", default=[], metavar="NAME=VALUE",
                        help="export and sync: property of the database connection; may be repeated")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    args = parser.parse_args(argv)

    spark = (SparkSession.builder.appName(f"vidmart-{args.job}")
             .config("spark.ui.enabled", "false")
             .getOrCreate())
    use_utc(spark)
    if args.job in ("refresh", *TASKS, *EXPORTS):
        if not args.root:
            parser.error(f"{args.job} needs --root")
        layout = refresh_plan.RefreshLayout(args.root.rstrip("/"))
        changes = None
        if args.job in EXPORTS:
            if not args.database:
                parser.error(f"{args.job} needs --database")
            properties = dict(text.split("=", 1) for text in args.property)
            changes = EXPORTS[args.job](spark, read_star(spark, layout.warehouse), args.database, properties)
        else:
            refresh_plan.seed_raw(spark, args.landed, layout)
            for task in TASKS if args.job == "refresh" else [args.job]:
                TASKS[task](spark, args.landed.rstrip("/"), layout)
        if args.job == "sync":
            result = changes
        else:
            result = (read_mart(spark, layout.marts, "top_channels_by_engagement") if args.job == "refresh"
                      else refresh_plan.table_sizes(spark, layout))
    else:
        result = getattr(jobs, args.job)(spark, args.landed)
    result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
