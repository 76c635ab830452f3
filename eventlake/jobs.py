"""Command-line entry points for scheduled runs (``spark-submit eventlake/jobs.py ...``).

* ``ingest``: start the streaming ingest from a topic log folder or a Kafka broker;
* ``stage``: stage the days before a run date (yesterday by default) into silver;
* ``report``: run one report over a folder of tables and write it as Parquet.

The session comes from ``SparkSession.builder.getOrCreate()``, so master,
resources and ``spark.checkpoint.dir`` are whatever ``spark-submit`` configured.
"""

from __future__ import annotations

import argparse
import datetime as dt
import importlib
from collections.abc import Sequence

from pyspark.sql import SparkSession

from eventlake.operators.staging import QUARANTINE_SCHEMA, stage_silver
from eventlake.operators.versions import create_versioned_table
from eventlake.schema import SILVER_SCHEMA
from eventlake.streaming.ingest import IngestTarget, run_to_end, start_ingest, start_kafka_ingest

REPORT_MODULES = (
    "silver_metrics",
    "behaviour",
    "marts",
    "approx",
    "source_health",
    "raw_quality",
    "staging_review",
    "backfill",
)


def parser() -> argparse.ArgumentParser:
    top = argparse.ArgumentParser(prog="eventlake.jobs", description=__doc__.splitlines()[0])
    sub = top.add_subparsers(dest="command", required=True)

    ingest = sub.add_parser("ingest", help="land the topic log into the raw table")
    source = ingest.add_mutually_exclusive_group(required=True)
    source.add_argument("--source", help="folder of Kafka-shaped Parquet record files")
    source.add_argument("--kafka", help="Kafka bootstrap servers")
    ingest.add_argument("--table", default="raw.events")
    ingest.add_argument("--location", required=True, help="folder of the raw table")
    ingest.add_argument("--checkpoint", required=True, help="checkpoint folder of this query only")
    ingest.add_argument("--start-offsets", help="Parquet table of (topic, partition, offset) floors")
    ingest.add_argument("--interval", default="10 seconds")
    ingest.add_argument("--drain", action="store_true", help="land what is available, then stop")
    ingest.add_argument("--max-per-trigger", type=int, help="files (folder) or offsets (Kafka) per micro-batch")

    stage = sub.add_parser("stage", help="stage the days before a run date into silver")
    stage.add_argument("--raw-table", default="raw.events")
    stage.add_argument("--silver-table", default="silver.events")
    stage.add_argument("--silver-location", required=True)
    stage.add_argument("--quarantine-table", default="silver.quarantine")
    stage.add_argument("--quarantine-location", required=True)
    stage.add_argument("--run-date", type=dt.date.fromisoformat, default=dt.datetime.now(dt.timezone.utc).date())
    stage.add_argument("--lookback-days", type=int, default=1)

    report = sub.add_parser("report", help="run one report and write it as Parquet")
    report.add_argument("name", help="report function, e.g. daily_event_counts")
    report.add_argument("--tables", required=True, help="folder holding <table>.parquet inputs")
    report.add_argument("--out", required=True, help="output folder (replaced)")
    return top


def find_report(name: str):
    """The report function ``name`` from the plan modules."""
    for module_name in REPORT_MODULES:
        module = importlib.import_module(f"eventlake.plans.{module_name}")
        fn = getattr(module, name, None)
        if callable(fn) and fn.__module__ == module.__name__:
            return fn
    raise SystemExit(f"unknown report {name!r}")


def run(args: argparse.Namespace, spark: SparkSession) -> None:
    if args.command == "ingest":
        target = IngestTarget(args.table, args.location, args.checkpoint)
        floors = spark.read.parquet(args.start_offsets) if args.start_offsets else None
        if args.kafka:
            query = start_kafka_ingest(spark, args.kafka, target, floors, args.drain, args.interval, args.max_per_trigger)
        else:
            query = start_ingest(
                spark, args.source, target, floors, drain=args.drain, interval=args.interval,
                max_files_per_trigger=args.max_per_trigger,
            )
        run_to_end(query)
    elif args.command == "stage":
        create_versioned_table(spark, args.silver_table, SILVER_SCHEMA, ("date",), args.silver_location)
        create_versioned_table(spark, args.quarantine_table, QUARANTINE_SCHEMA, ("date",), args.quarantine_location)
        stage_silver(spark, spark.table(args.raw_table), args.silver_table, args.run_date, args.lookback_days, args.quarantine_table)
    elif args.command == "report":
        find_report(args.name)(spark, args.tables).write.mode("overwrite").parquet(args.out)


def main(argv: Sequence[str] | None = None) -> None:
    args = parser().parse_args(argv)
    run(args, SparkSession.builder.appName(f"eventlake-{args.command}").getOrCreate())


if __name__ == "__main__":
    main()
