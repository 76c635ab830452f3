"""Record logs as they occur in production: folders of files, files in any order, and logs without usable records."""

from __future__ import annotations

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from eventlake.functions.messages import is_json_object, parse_event
from eventlake.functions.timestamps import text_date
from eventlake.operators.produce import publish_by_topic
from eventlake.operators.validate import with_reject_reason
from eventlake.plans import ingest_jobs, raw_quality
from eventlake.sources.topics import distinct_records, subscribe_topic_pattern
from eventlake.streaming import ingest
from eventlake.streaming.ingest import run_to_end, start_ingest


@pytest.fixture(scope="module")
def records(spark):
    return spark.read.parquet(data_dir("sf0.001") + "/topic_records.parquet")


def test_files_in_any_order_lose_no_record_and_all_batches_are_reported(spark, records, tmp_path):
    bounds = records.selectExpr("percentile(unix_micros(timestamp), array(0.25, 0.5, 0.75)) AS q").first()["q"]
    quarter = sum((F.unix_micros("timestamp") > bound).cast("int") for bound in bounds)
    for i in (3, 2, 1, 0, 0):  # newest first, and one file twice
        records.where(quarter == i).coalesce(1).write.mode("append").parquet(f"{tmp_path}/log")
    spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", "2")
    try:
        target = ingest_jobs.new_target(spark, "order")
        counts = ingest_jobs.ingest_with_batch_counts(spark, f"{tmp_path}/log", target).collect()
    finally:
        spark.conf.unset("spark.sql.streaming.numRecentProgressUpdates")
    want = distinct_records(subscribe_topic_pattern(records)).count()
    assert spark.table(target.table).count() == sum(row["rows"] for row in counts) == want
    assert len(counts) == 4


def test_two_publishes_keep_all_messages_apart(spark, tmp_path):
    messages = spark.range(5).selectExpr("CAST(NULL AS binary) AS key", "CAST(CONCAT('{\"event_id\":\"', id, '\"}') AS binary) AS value", "'item_liked' AS topic")
    for _ in range(2):
        publish_by_topic(messages, f"{tmp_path}/store")
    stored = spark.read.parquet(f"{tmp_path}/store")
    assert distinct_records(stored).count() == 10
    target = ingest_jobs.new_target(spark, "published")
    run_to_end(start_ingest(spark, f"{tmp_path}/store", target, drain=True))
    assert spark.table(target.table).count() == 10


def test_text_after_an_object_or_a_date_is_not_accepted(spark):
    texts = ['{"event_id":"a"} junk', '{"event_id":"a"}', ' {"event_id":"a"} \n']
    rows = spark.createDataFrame([(text,) for text in texts], "text string").select(parse_event("text")["event_id"]).collect()
    assert [row[0] for row in rows] == [None, "a", "a"]
    # Several values that end with a brace, and texts that only look like it.
    more = ['{"event_id":"a"} {"event_id":"b"}', '{"event_id":"a"},{"event_id":"b"}', '{"event_id":"a"} junk}', '{"event_id":"a"}}', '{"event_id":"a"}] {}',
            '{"event_id":"{"}}', '{"event_id":":{"}}', '{"event_id":"a"}}, {"b":{"c":1}']
    whole = ['{"event_id":"} {"}', '{"event_id":"a","payload":{"user_id":1},"client":{"os":"x"}}', '{"event_id":"\\"}{"}', '{"payload":{"user_id":1}}', "{}"]
    rows = spark.createDataFrame([(text,) for text in more + whole], "text string").select(parse_event("text")["event_id"], is_json_object("text")).collect()
    assert [tuple(row) for row in rows] == [(None, False)] * len(more) + [("} {", True), ("a", True), ('"}{', True), (None, True), (None, True)]
    dates = spark.createDataFrame([("2025-03-05\n",), ("2025-03-05",)], "text string").select(text_date("text")).collect()
    assert dates[0][0] is None and str(dates[1][0]) == "2025-03-05"


def test_undated_rows_fail_only_where_a_date_is_needed(spark):
    raw = spark.read.parquet(data_dir("odd") + "/raw_events.parquet")
    undated = raw.where("date IS NULL")
    assert with_reject_reason(undated).where("reject_reason IS NULL").count() > 0
    assert raw_quality.undated_rejects(raw).where("reject_reason IS NULL").count() == 0


def test_kafka_drain_starts_at_the_earliest_offset(spark, monkeypatch):
    class Subscribed(Exception):
        pass

    def subscribe(_, options):
        raise Subscribed(options["startingOffsets"])

    monkeypatch.setattr(ingest, "read_kafka_stream", subscribe)
    for drain, start in ((True, "earliest"), (False, "latest")):
        with pytest.raises(Subscribed, match=start):
            ingest.start_kafka_ingest(spark, "broker:9092", ingest_jobs.new_target(spark, "kafka"), drain=drain)
