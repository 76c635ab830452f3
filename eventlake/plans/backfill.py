"""Backfill jobs: a flat legacy action table becomes event messages, published and replayed.

The envelope, payload shaping, time formatting and JSON encoding are narrow
projections.  Publishing writes Kafka-shaped records to an offline topic store
(or to Kafka with ``format("kafka")``); replaying lands that store through the
same streaming ingest as live traffic, into its own table and checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlake.functions.timestamps import format_event_time
from eventlake.operators.produce import (
    build_envelope,
    encode_event_json,
    known_actions,
    publish_by_topic,
    shape_payload,
    to_topic_messages,
)
from eventlake.runtime import new_run_dir, read_table, run_tag
from eventlake.streaming.ingest import IngestTarget, landed_table, run_to_end, start_ingest


def load_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The legacy action export."""
    return read_table(spark, tables_dir, "backfill_actions")


def build_event_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event envelopes (id, type, time text, typed payload fields) for the known actions."""
    return build_envelope(load_actions(spark, tables_dir))


def shape_event_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per known action: its event type and only the payload fields that type carries."""
    shaped = shape_payload(known_actions(load_actions(spark, tables_dir)))
    return shaped.select("action_id", "event_type", "quantity", "rating", "reason")


def format_event_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct action's instant rendered in the producer's ISO 8601 UTC format."""
    actions = load_actions(spark, tables_dir).dropDuplicates(["action_id"])
    return actions.select("action_id", "occurred_at", format_event_time("occurred_at").alias("timestamp"))


def encode_event_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Envelopes serialised as wire JSON, absent fields left out."""
    return encode_event_json(build_envelope(load_actions(spark, tables_dir)))


def publish_actions(spark: SparkSession, actions: DataFrame, store_path: str) -> None:
    """Publish the known actions of a table as event messages to an offline topic store."""
    publish_by_topic(to_topic_messages(build_envelope(actions)), store_path)


def publish_backfill_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill job: publish every known action to the topic named by its type; returns what was published."""
    store = new_run_dir(spark, "topic-store")
    publish_actions(spark, load_actions(spark, tables_dir), store)
    return spark.read.parquet(store).select("topic", "key", "value")


def replay_backfill_through_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay an action table end to end: publish, ingest like live traffic, return the landed rows.

    The replay lands in its own table and checkpoint, apart from the live
    stream's sink, draining everything published and then stopping.
    """
    run = new_run_dir(spark, "replay")
    store = f"{run}/topic-store"
    publish_actions(spark, load_actions(spark, tables_dir), store)
    target = IngestTarget(
        table=f"raw.backfill_events_{run_tag(run)}", location=f"{run}/raw-events", checkpoint=f"{run}/checkpoint"
    )
    run_to_end(start_ingest(spark, store, target, drain=True))
    return landed_table(spark, target)
