"""Topic record sources: file selection and subscription patterns."""

from __future__ import annotations

from conftest import data_dir

from eventlake.runtime import read_table
from eventlake.sources.topics import read_topic_records, subscribe_topic_pattern, topic_matches


def test_glob_picks_the_record_file_only(spark):
    folder = data_dir("sf0.001")
    records = read_topic_records(spark, folder, glob="topic_records.parquet")
    assert records.count() == read_table(spark, folder, "topic_records").count()
    assert [f.name for f in records.schema.fields] == ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]


def test_patterns_are_anchored_and_case_sensitive(spark):
    df = spark.createDataFrame([(t,) for t in ["item_viewed", "item_saved", "item_viewed_x", "xitem_saved", "ITEM_SAVED"]], "topic string")
    kept = {r[0] for r in subscribe_topic_pattern(df, "item_(viewed|saved)").collect()}
    assert kept == {"item_viewed", "item_saved"}
    plan = df.filter(topic_matches("item_(viewed|saved)"))._jdf.queryExecution().optimizedPlan().toString()
    assert "StartsWith" not in plan
