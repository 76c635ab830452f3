"""Checks and reports over the landed raw event table.

Validation is one ordered ``CASE WHEN`` per row; reports are grouped
aggregates over it.  The acceptance query reads the raw table back and sums
order revenue in integer cents.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.functions.money import price_cents
from eventlake.functions.timestamps import event_instant, utc_date
from eventlake.operators.dedup import first_per_key
from eventlake.operators.ingest import flatten_payload
from eventlake.operators.staging import QUARANTINE_SCHEMA, create_quarantine_table
from eventlake.operators.staging import extract_previous_day as extract_days
from eventlake.operators.validate import reject_counts_columns, with_reject_reason
from eventlake.runtime import new_run_dir, read_table, run_tag
from eventlake.schema import PAYLOAD_FIELDS, REJECT_REASONS


def load_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed raw event table."""
    return read_table(spark, tables_dir, "raw_events")


def validate_raw_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed row with the first validation rule it breaks (null when it passes)."""
    checked = with_reject_reason(load_raw(spark, tables_dir))
    return checked.select("event_id", "event_type", "timestamp", "topic", "date", "reject_reason")


def reject_counts_by_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected landed rows per topic and rejection reason over the whole raw table."""
    checked = with_reject_reason(load_raw(spark, tables_dir)).filter(F.col("reject_reason").isNotNull())
    return checked.groupBy("topic", "reject_reason").agg(F.count(F.lit(1)).alias("rows"))


def data_quality_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily scorecard per landed date: rows, valid rows, rejects per rule and duplicate valid ids.

    One scan: rows are first reduced per (date, event_id), where repeated ids
    collapse map-side, then summed per date; duplicates are the valid rows of
    an id beyond its first.
    """
    checked = with_reject_reason(load_raw(spark, tables_dir))
    valid = F.col("reject_reason").isNull()
    per_id = checked.groupBy("date", "event_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(valid, 1)).alias("valid"),
        *reject_counts_columns(),
    )
    return per_id.groupBy("date").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.sum("valid").cast("bigint").alias("valid"),
        *[F.sum(r).cast("bigint").alias(r) for r in REJECT_REASONS],
        F.sum(F.greatest(F.col("valid") - 1, F.lit(0))).cast("bigint").alias("duplicates"),
    )


def undated_rejects(raw: DataFrame) -> DataFrame:
    """Raw rows that landed without a date, each with the rule it breaks (never null)."""
    return with_reject_reason(raw.filter(F.col("date").isNull()), need_date=True)


def triage_null_date_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate the raw rows that landed without a date, which no daily run selects.

    The rejects are written to a quarantine table (their date partition is the
    null partition) so that they are kept for repair rather than lost.
    """
    run = new_run_dir(spark, "triage")
    table = f"silver.quarantine_{run_tag(run)}"
    create_quarantine_table(spark, table, f"{run}/quarantine")
    rejects = undated_rejects(load_raw(spark, tables_dir)).select(*[f.name for f in QUARANTINE_SCHEMA.fields])
    rejects.write.insertInto(table)
    return spark.table(table).select("topic", "event_id", "timestamp", "reject_reason")


def dedup_raw(raw: DataFrame) -> DataFrame:
    """One landed row per event id (no validation); the earliest parsed instant wins.

    Rows whose timestamp does not parse rank after all that do; ties go to the
    smallest event_type, timestamp, topic, date, then payload fields, nulls
    first.  Rows with a null or empty id pass through unchanged and unmerged.
    """
    flat = flatten_payload(raw)
    no_id = F.col("event_id").isNull() | (F.col("event_id") == "")
    instant = event_instant("timestamp")
    order = [instant.isNull(), instant, "event_type", "timestamp", "topic", "date", *PAYLOAD_FIELDS]
    with_id = first_per_key(flat.filter(~no_id), "event_id", order)
    return with_id.unionByName(flat.filter(no_id))


def dedup_raw_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed events reduced to one row per event id, payload flattened."""
    return dedup_raw(load_raw(spark, tables_dir))


def extract_previous_day(
    spark: SparkSession, tables_dir: str, run_date: dt.date | str = "2025-03-16", lookback_days: int = 1
) -> DataFrame:
    """Raw events of the days before ``run_date`` (one day by default), all columns unchanged."""
    return extract_days(load_raw(spark, tables_dir), run_date, lookback_days)


def utc_date_mismatch_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed date: rows, rows whose timestamp does not parse, and parsed rows whose UTC date differs."""
    raw = load_raw(spark, tables_dir).select("date", event_instant("timestamp").alias("instant"))
    shifted = F.col("instant").isNotNull() & ~utc_date("instant").eqNullSafe(F.col("date"))
    return raw.groupBy("date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("instant").isNull(), 1)).alias("unparsed"),
        F.count(F.when(shifted, 1)).alias("shifted"),
    )


DAILY_TOPIC_REVENUE_SQL = """
SELECT topic, date, count(*)::BIGINT AS events,
  coalesce(sum(round(payload.price::DECIMAL(18,6), 2) * 100 * payload.quantity)
    FILTER (WHERE event_type = 'item_ordered' AND payload.price IS NOT NULL AND payload.quantity IS NOT NULL), 0)::BIGINT
    AS revenue_cents
FROM raw_events GROUP BY topic, date
"""


def topic_day_revenue(raw: DataFrame) -> DataFrame:
    """Landed events and order revenue in cents per (topic, date); no validation or deduplication."""
    p = F.col("payload")
    is_order = (
        (F.col("event_type") == "item_ordered") & p.getField("price").isNotNull() & p.getField("quantity").isNotNull()
    )
    cents = F.when(is_order, price_cents(p.getField("price")) * p.getField("quantity"))
    return raw.groupBy("topic", "date").agg(
        F.count(F.lit(1)).alias("events"), F.coalesce(F.sum(cents), F.lit(0)).cast("bigint").alias("revenue_cents")
    )


def daily_topic_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The acceptance query: landed events and order revenue per topic and day, from the raw table."""
    return topic_day_revenue(load_raw(spark, tables_dir))
