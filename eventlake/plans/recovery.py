"""Recovery jobs: mend rejected messages and land them again, and rebuild all tables from the retained records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.functions.messages import JSON_OPTIONS, decode_value, whole_text
from eventlake.operators.ingest import records_to_raw
from eventlake.operators.sinks import write_partitioned_table
from eventlake.operators.staging import QUARANTINE_SCHEMA, stage_silver_dates
from eventlake.operators.validate import with_reject_reason
from eventlake.operators.versions import create_versioned_table
from eventlake.plans.ingest_jobs import new_target
from eventlake.plans.marts import ACTION_COLUMNS, item_daily_facts
from eventlake.runtime import cut_lineage, is_complete, new_run_dir, run_tag
from eventlake.schema import PAYLOAD_FIELDS, RAW_COLUMNS, SILVER_SCHEMA
from eventlake.sources.topics import distinct_records, read_topic_records, record_log, subscribe_topic_pattern
from eventlake.streaming.ingest import IngestTarget, landed_table, run_to_end, start_ingest
from eventlake.streaming.landing import TableWriter

REPAIRS = "repairs"
POSITION = ("topic", "partition", "offset")
# Which event type each of these payload fields belongs to.
FIELD_TYPES = {"quantity": "item_ordered", "rating": "item_rated", "reason": "item_reported"}


def _plain(text: str) -> Column:
    return F.lower(F.trim(text))


def mend_messages(records: DataFrame) -> DataFrame:
    """Raw rows of rejected records that pass all rules once mended, with their position and the first rule they broke.

    Only what is certain is mended: the spelling of types and reasons, a missing
    type (the topic names it), numbers sent as text, and fields that the event's
    type doesn't have.
    """
    kept = [*POSITION[1:], "value"]
    rejected = with_reject_reason(records_to_raw(records, keep=kept)).where("reject_reason IS NOT NULL")
    sent = F.from_json(whole_text(decode_value("value")), "struct<payload: map<string,string>>", JSON_OPTIONS)["payload"]
    rows = rejected.withColumns({"sent": sent, "event_type": F.coalesce(_plain("event_type"), F.col("topic"))})

    def number(name: str, kind: str, digits: str) -> Column:
        # A number would have been read as one, so digits that were not are text.
        text = F.col("sent")[name]
        return F.coalesce(F.col(f"payload.{name}"), F.when(text.rlike(rf"\A{digits}\z"), text.try_cast(kind)))

    fields = {name: number(name, "int", "[0-9]+") for name in ("user_id", "item_id", "quantity", "rating")}
    fields |= {"category": F.col("payload.category"), "price": number("price", "float", r"[0-9]+(\.[0-9]+)?"), "reason": _plain("payload.reason")}
    fields |= {name: F.when(F.col("event_type") == kind, fields[name]) for name, kind in FIELD_TYPES.items()}
    payload = F.when(F.col("payload").isNotNull(), F.struct(*[fields[name].alias(name) for name in PAYLOAD_FIELDS]))
    mended = rows.withColumn("payload", payload).withColumnRenamed("reject_reason", "broken_rule")
    passed = with_reject_reason(mended).where("reject_reason IS NULL")
    return passed.select(*RAW_COLUMNS, "partition", "offset", F.col("broken_rule").alias("reject_reason"))


def land_repairs(spark: SparkSession, mended: DataFrame, target: IngestTarget) -> int:
    """Add mended events to the raw table, each once however often this runs; returns how many were new.

    A mended event keeps the offset of its record under a negative partition
    number, so it is told apart from the record itself.
    """
    writer = TableWriter(spark, target.table, target.location, REPAIRS)
    rows = mended.drop("reject_reason").withColumn("partition", -1 - F.col("partition"))
    return writer.land_new(rows)


def repair_rejected_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the log, mend what validation rejects, land that again; returns the mended events."""
    log, target = record_log(spark, tables_dir), new_target(spark, "repair")
    run_to_end(start_ingest(spark, target=target, drain=True, **log))
    records = distinct_records(subscribe_topic_pattern(read_topic_records(spark, **log)))
    mended = cut_lineage(spark, mend_messages(records), "mended")
    land_repairs(spark, mended, target)
    fields = [F.col(f"payload.{name}").alias(name) for name in PAYLOAD_FIELDS]
    return mended.select(*POSITION, "event_id", "event_type", "timestamp", *fields, "reject_reason")


def rebuild_tables(spark: SparkSession, log: dict[str, str | None], root: str) -> DataFrame:
    """Rebuild the raw table, silver, its quarantine and the daily item mart below ``root``; returns the mart.

    Run again with the same ``root`` after a failure, it goes on after the last
    stage that finished.  Table names end with the last part of ``root``.
    """
    tag = run_tag(root)
    target = IngestTarget(f"raw.events_{tag}", f"{root}/raw", f"{root}/checkpoint")
    silver, quarantine, mart = f"silver.events_{tag}", f"silver.quarantine_{tag}", f"mart.item_daily_{tag}"
    run_to_end(start_ingest(spark, target=target, drain=True, **log))
    if not is_complete(spark, f"{root}/staged"):
        create_versioned_table(spark, silver, SILVER_SCHEMA, ("date",), f"{root}/silver")
        create_versioned_table(spark, quarantine, QUARANTINE_SCHEMA, ("date",), f"{root}/quarantine")
        days = stage_silver_dates(spark, landed_table(spark, target), silver, quarantine)
        spark.createDataFrame([(day,) for day in days], "date date").write.mode("overwrite").parquet(f"{root}/staged")
    if not is_complete(spark, f"{root}/mart"):
        spark.sql("CREATE DATABASE IF NOT EXISTS mart")
        write_partitioned_table(item_daily_facts(spark.table(silver)), mart, f"{root}/mart")
    return spark.table(mart).select("date", "item_id", *ACTION_COLUMNS, "units", "revenue", "rating_sum")


def rebuild_tables_from_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild all tables from the retained records alone; returns the daily item mart."""
    return rebuild_tables(spark, record_log(spark, tables_dir), new_run_dir(spark, "rebuild"))
