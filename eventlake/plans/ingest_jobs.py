"""Ingest jobs: land the topic record log into the raw event table.

Each job runs the streaming ingest (subscribe, floors, parse, date, file sink
into a partitioned catalog table) until it has drained what is available, then
returns the landed table as read back.  Each run gets its own table location
and checkpoint under the shared root.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from eventlake.operators.catalog import create_event_table
from eventlake.operators.ingest import records_to_raw
from eventlake.operators.sinks import append_table, file_layout
from eventlake.runtime import new_run_dir, read_table, run_tag
from eventlake.sources.text import read_text_messages
from eventlake.sources.topics import record_log
from eventlake.streaming.ingest import IngestTarget, batch_row_counts, landed_table, run_to_end, start_ingest


def new_target(spark: SparkSession, purpose: str) -> IngestTarget:
    """A fresh raw table (in the ``raw`` namespace) and checkpoint for one run."""
    run = new_run_dir(spark, purpose)
    return IngestTarget(table=f"raw.events_{run_tag(run)}", location=f"{run}/raw-events", checkpoint=f"{run}/checkpoint")


def ingest_topic_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the item topics from their saved floors into the raw table; return the landed rows."""
    target = new_target(spark, "ingest")
    floors = read_table(spark, tables_dir, "start_offsets")
    run_to_end(start_ingest(spark, target=target, start_offsets=floors, drain=True, **record_log(spark, tables_dir)))
    return landed_table(spark, target)


def ingest_all_records_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drain every retained record of the item topics from the earliest offset into the raw table."""
    target = new_target(spark, "backfill-ingest")
    run_to_end(start_ingest(spark, target=target, drain=True, **record_log(spark, tables_dir)))
    return landed_table(spark, target)


def raw_file_layout(spark: SparkSession, tables_dir: str, max_records_per_file: int = 1000) -> DataFrame:
    """Land all records with a file cap, then describe the files of each (topic, date) directory."""
    target = new_target(spark, "layout")
    query = start_ingest(spark, target=target, drain=True, max_records_per_file=max_records_per_file, **record_log(spark, tables_dir))
    run_to_end(query)
    return file_layout(landed_table(spark, target)).select("topic", "date", "rows", "files", "max_file_rows")


def ingest_with_batch_counts(
    spark: SparkSession,
    store_path: str,
    target: IngestTarget,
    start_offsets: DataFrame | None = None,
    max_files_per_trigger: int = 1,
) -> DataFrame:
    """Drain a topic store file by file and report the rows each non-empty micro-batch wrote."""
    run_to_end(start_ingest(spark, store_path, target, start_offsets=start_offsets, drain=True, max_files_per_trigger=max_files_per_trigger))
    return batch_row_counts(spark, target)


def land_text_messages(
    spark: SparkSession, text_path: str, table: str, location: str, today: dt.date | str | None = None
) -> DataFrame:
    """Land untagged event messages (one JSON text per line) with topic ``unknown``; returns the table."""
    create_event_table(spark, table, location)
    raw = records_to_raw(read_text_messages(spark, text_path), today=today)
    append_table(raw, table)
    return spark.table(table)
