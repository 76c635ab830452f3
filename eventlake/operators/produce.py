"""Producer-side operators: turn a flat action table into event messages.

Used for backfill and replay: legacy exports become envelopes in the wire
format, are serialised to JSON and published to the topic named by their type.
Everything is a narrow projection except the removal of exported duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.functions.money import price_decimal
from eventlake.functions.timestamps import format_event_time
from eventlake.runtime import is_folder
from eventlake.schema import EVENT_TYPES, PAYLOAD_FIELDS, TOPIC_RECORD_SCHEMA

ENVELOPE_COLUMNS = ("event_id", "event_type", "timestamp", *PAYLOAD_FIELDS)

# Payload fields that only one event type carries.
TYPE_ONLY_FIELDS = {"quantity": "item_ordered", "rating": "item_rated", "reason": "item_reported"}


def normalise_action(action: str = "action"):
    """An action name with surrounding blanks removed and lower-cased."""
    return F.lower(F.trim(F.col(action)))


def known_actions(actions: DataFrame, action: str = "action") -> DataFrame:
    """One row per ``action_id`` whose normalised action is one of the seven event types.

    Rows exported twice share their ``action_id`` and are copies; the
    deduplication is a partial aggregate, so a repeated id is reduced map-side.
    """
    typed = actions.dropDuplicates(["action_id"]).withColumn("event_type", normalise_action(action))
    return typed.filter(F.col("event_type").isin(*EVENT_TYPES))


def shape_payload(events: DataFrame) -> DataFrame:
    """Keep quantity only on orders, rating only on ratings and reason only on reports.

    Values are not range-checked: an odd value is carried as is on its own type.
    """
    out = events
    for field, owner in TYPE_ONLY_FIELDS.items():
        out = out.withColumn(field, F.when(F.col("event_type") == owner, F.col(field)))
    return out


def build_envelope(actions: DataFrame, id_prefix: str = "evt_") -> DataFrame:
    """Flat envelope rows (id, type, time text, payload fields) from an action table.

    ``event_id`` is the prefix plus ``action_id``; ``timestamp`` is
    ``occurred_at`` in the producer's UTC format; the price is rounded half up
    to two decimals.  Unknown or null actions give no row.
    """
    typed = shape_payload(known_actions(actions))
    return typed.select(
        F.concat(F.lit(id_prefix), F.col("action_id").cast("string")).alias("event_id"),
        "event_type",
        format_event_time("occurred_at").alias("timestamp"),
        F.col("user_id").cast("int").alias("user_id"),
        F.col("item_id").cast("int").alias("item_id"),
        "category",
        price_decimal("price").alias("price"),
        F.col("quantity").cast("int").alias("quantity"),
        F.col("rating").cast("int").alias("rating"),
        "reason",
    )


def envelope_struct(envelopes: DataFrame):
    """The nested event (``payload`` as a struct) of flat envelope rows."""
    payload = F.struct(*[F.col(f) for f in PAYLOAD_FIELDS]).alias("payload")
    return F.struct("event_id", "event_type", "timestamp", payload)


def encode_event_json(envelopes: DataFrame) -> DataFrame:
    """Serialise envelopes as wire JSON (``event_id``, ``json``); null fields are left out."""
    return envelopes.select("event_id", F.to_json(envelope_struct(envelopes), {"ignoreNullFields": "true"}).alias("json"))


def to_topic_messages(envelopes: DataFrame) -> DataFrame:
    """Messages ready for a topic sink: ``topic`` from the event type, null ``key``, JSON bytes as ``value``."""
    encoded = envelopes.select(
        F.col("event_type").alias("topic"),
        F.lit(None).cast("binary").alias("key"),
        F.encode(F.to_json(envelope_struct(envelopes), {"ignoreNullFields": "true"}), "UTF-8").alias("value"),
    )
    return encoded.select("topic", "key", "value")


def kafka_sink_options(bootstrap_servers: str) -> dict[str, str]:
    """Options for ``df.write.format("kafka")``; the ``topic`` column routes each message."""
    return {"kafka.bootstrap.servers": bootstrap_servers}


def publish_to_kafka(messages: DataFrame, bootstrap_servers: str) -> None:
    """Send messages to a Kafka broker; each goes to the topic in its ``topic`` column.

    Delivery failures fail the write job, so a publish never ends as a silent
    partial write.
    """
    messages.write.format("kafka").options(**kafka_sink_options(bootstrap_servers)).save()


def publish_by_topic(messages: DataFrame, store_path: str) -> None:
    """Append messages to an offline topic store: Kafka-shaped Parquet records.

    The store assigns what a broker would: one partition per writing task, a
    unique increasing offset past all earlier ones and the arrival time.  No shuffle is needed.  The
    write job commits all of its files or fails, so a publish is never a silent
    partial write.  With a broker, write ``messages`` with ``format("kafka")``.
    """
    spark = messages.sparkSession
    held = spark.read.schema(TOPIC_RECORD_SCHEMA).parquet(store_path).agg(F.max("offset")).first()[0] if is_folder(spark, store_path) else None
    records = messages.select(
        "key",
        "value",
        "topic",
        F.spark_partition_id().alias("partition"),
        (F.monotonically_increasing_id() + (0 if held is None else held + 1)).alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    records.select(*[F.col(f.name).cast(f.dataType) for f in TOPIC_RECORD_SCHEMA.fields]).write.mode("append").parquet(
        store_path
    )
