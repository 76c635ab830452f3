"""Backfill: envelopes, payload shaping, time format, JSON encoding and publishing."""

from __future__ import annotations

import datetime as dt

from conftest import data_dir
from pyspark.sql import functions as F

from eventlake.functions.messages import parse_event
from eventlake.operators.produce import build_envelope, encode_event_json, publish_by_topic, to_topic_messages
from eventlake.plans import backfill
from eventlake.runtime import read_table

COLS = "action_id long, action string, occurred_at timestamp, user_id int, item_id int, category string, price double, quantity int, rating int, reason string"


def _actions(spark):
    # Made-up action rows for the test, including odd ones (padded case, unknown and null actions, a copy).
    t = dt.datetime(2025, 3, 5, 10, 0, 0, tzinfo=dt.timezone.utc)
    rows = [
        (1, "item_ordered", t, 1, 2, "books", 12.345, 3, 4, "spam"),
        (2, " ITEM_RATED ", t.replace(microsecond=120), 1, 2, "toys", 100.0, 3, 4, "spam"),
        (3, "item_reported", None, None, 2, "toys", None, None, None, "weird"),
        (4, "item_shared", t, 1, 2, "toys", 1.0, None, None, None),
        (5, None, t, 1, 2, "toys", 1.0, None, None, None),
        (1, "item_ordered", t, 1, 2, "books", 12.345, 3, 4, "spam"),
    ]
    return spark.createDataFrame(rows, COLS)


def test_envelopes(spark):
    env = {r["event_id"]: r for r in build_envelope(_actions(spark)).collect()}
    assert set(env) == {"evt_1", "evt_2", "evt_3"}
    assert env["evt_1"]["timestamp"] == "2025-03-05T10:00:00+00:00"
    assert env["evt_2"]["timestamp"] == "2025-03-05T10:00:00.000120+00:00"
    assert env["evt_3"]["timestamp"] is None
    assert str(env["evt_1"]["price"]) == "12.35"
    assert (env["evt_1"]["quantity"], env["evt_1"]["rating"], env["evt_1"]["reason"]) == (3, None, None)
    assert (env["evt_2"]["event_type"], env["evt_2"]["quantity"], env["evt_2"]["rating"]) == ("item_rated", None, 4)
    assert (env["evt_3"]["reason"], env["evt_3"]["quantity"]) == ("weird", None)


def test_json_round_trip_and_absent_fields(spark):
    env = build_envelope(read_table(spark, data_dir("odd"), "backfill_actions"))
    encoded = encode_event_json(env)
    assert encoded.filter(F.col("json").contains("null")).count() == 0
    back = encoded.select("event_id", parse_event("json").alias("e")).select(
        "event_id", "e.event_type", "e.timestamp", "e.payload.*"
    )
    expected = env.withColumn("price", F.col("price").cast("float"))
    cols = ["event_id", "event_type", "timestamp", "user_id", "item_id", "category", "price", "quantity", "rating", "reason"]
    assert sorted(map(tuple, back.select(*cols).collect()), key=str) == sorted(map(tuple, expected.select(*cols).collect()), key=str)


def test_publish_counts_per_topic(spark, tmp_path):
    env = build_envelope(read_table(spark, data_dir("sf0.001"), "backfill_actions"))
    store = str(tmp_path / "store")
    publish_by_topic(to_topic_messages(env), store)
    published = spark.read.parquet(store)
    per_topic = {r[0]: r[1] for r in published.groupBy("topic").count().collect()}
    per_type = {r[0]: r[1] for r in env.groupBy("event_type").count().collect()}
    assert per_topic == per_type
    assert published.select("topic", "partition", "offset").distinct().count() == published.count()
    assert published.filter(F.col("key").isNotNull()).count() == 0


def test_replay_lands_every_envelope_on_its_utc_date(spark):
    folder = data_dir("sf0.001")
    landed = backfill.replay_backfill_through_ingest(spark, folder)
    env = backfill.build_event_envelopes(spark, folder)
    assert landed.count() == env.count()
    assert landed.filter(F.col("topic") != F.col("event_type")).count() == 0
    actions = read_table(spark, folder, "backfill_actions").dropDuplicates(["action_id"])
    joined = landed.join(actions.select(F.concat(F.lit("evt_"), F.col("action_id").cast("string")).alias("event_id"), "occurred_at"), "event_id")
    mismatched = joined.filter(~F.col("date").eqNullSafe(F.to_date(F.convert_timezone(None, F.lit("UTC"), F.col("occurred_at")))))
    assert mismatched.count() == 0


def test_format_timestamps_read_back(spark):
    out = backfill.format_event_timestamps(spark, data_dir("odd"))
    back = out.filter(F.col("occurred_at").isNotNull()).filter(F.col("timestamp").cast("timestamp") != F.col("occurred_at"))
    assert back.count() == 0
    assert out.filter(F.col("occurred_at").isNull() & F.col("timestamp").isNotNull()).count() == 0
