"""The streaming ingest: subscription, floors, exactly-once landing, file layout, batch counts."""

from __future__ import annotations

import glob
import os

import pyarrow.parquet as pq
from conftest import data_dir
from pyspark.sql import functions as F

from eventlake.operators.ingest import records_to_raw
from eventlake.plans import ingest_jobs
from eventlake.runtime import read_table
from eventlake.sources.topics import distinct_records, start_from_offsets, subscribe_topic_pattern
from eventlake.streaming.ingest import IngestTarget, batch_row_counts, run_to_end, start_ingest


def _target(tmp_path, name="t"):
    return IngestTarget(table=f"raw.events_{name}_{os.getpid()}_{abs(hash(str(tmp_path))) % 10**8}",
                        location=str(tmp_path / "raw"), checkpoint=str(tmp_path / "cp"))


def _batch_raw(spark, folder, floors=True):
    records = distinct_records(subscribe_topic_pattern(read_table(spark, folder, "topic_records")))
    if floors:
        records = start_from_offsets(records, read_table(spark, folder, "start_offsets"))
    return records_to_raw(records)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_subscription_takes_whole_names_only(spark):
    df = spark.createDataFrame(
        [(t,) for t in ["item_viewed", "item_other", "audit_item_log", "items_archive", "ITEM_VIEWED", "item_"]], "topic string"
    )
    kept = {r[0] for r in subscribe_topic_pattern(df).collect()}
    assert kept == {"item_viewed", "item_other", "item_"}


def test_floors(spark):
    records = spark.createDataFrame(
        [("item_a", 0, o) for o in range(5)] + [("item_b", 0, o) for o in range(3)] + [("item_c", 1, 0)],
        "topic string, partition int, offset long",
    )
    floors = spark.createDataFrame([("item_a", 0, 3), ("item_b", 0, 10), ("other", 0, 1)], "topic string, partition int, offset long")
    kept = sorted(tuple(r) for r in start_from_offsets(records, floors).select("topic", "partition", "offset").collect())
    assert kept == [("item_a", 0, 3), ("item_a", 0, 4), ("item_c", 1, 0)]


def test_stream_equals_batch_and_restart_lands_each_record_once(spark, tmp_path):
    folder = data_dir("odd")
    records = read_table(spark, folder, "topic_records")
    floors = read_table(spark, folder, "start_offsets")
    store = str(tmp_path / "store")
    cutoff = F.lit("2025-03-16 00:00:00+00:00").cast("timestamp")
    records.filter(F.col("timestamp") < cutoff).coalesce(1).write.parquet(store, mode="append")
    target = _target(tmp_path, "resume")
    run_to_end(start_ingest(spark, store, target, start_offsets=floors, drain=True))
    first = spark.table(target.table).count()
    ids1 = [row.batch_id for row in batch_row_counts(spark, target).collect()]
    records.filter(F.col("timestamp") >= cutoff).coalesce(1).write.parquet(store, mode="append")
    # Floors given on restart are ignored: the checkpoint (and the floors saved with it) decide.
    run_to_end(start_ingest(spark, store, target, start_offsets=None, drain=True))
    landed = spark.table(target.table)
    assert 0 < first < landed.count()
    assert _rows(landed) == _rows(_batch_raw(spark, folder))
    counts = batch_row_counts(spark, target).collect()
    assert sum(row.rows for row in counts) == landed.count()
    ids2 = [row.batch_id for row in counts if row.batch_id not in ids1]
    assert ids2 and min(ids2) > max(ids1)
    # A third run with no new input lands nothing more.
    run_to_end(start_ingest(spark, store, target, drain=True))
    assert spark.table(target.table).count() == landed.count()


def test_files_are_capped_snappy_and_partitioned(spark, tmp_path):
    folder = data_dir("sf0.001")
    target = _target(tmp_path, "cap")
    run_to_end(start_ingest(spark, folder, target, glob="topic_records.parquet", drain=True, max_records_per_file=25))
    files = [f for f in glob.glob(f"{target.location}/topic=*/date=*/*.parquet")]
    assert files and all(f.endswith(".snappy.parquet") for f in files)
    assert max(pq.ParquetFile(f).metadata.num_rows for f in files) <= 25
    layout = ingest_jobs.file_layout(spark.table(target.table)).collect()
    for r in layout:
        assert r["max_file_rows"] <= 25 and r["files"] * 25 >= r["rows"]
    assert sum(r["rows"] for r in layout) == spark.table(target.table).count()


def test_empty_batch_writes_nothing(spark, tmp_path):
    folder = data_dir("sf0.001")
    store = str(tmp_path / "store")
    read_table(spark, folder, "topic_records").filter("topic = 'audit_item_log'").coalesce(1).write.parquet(store)
    target = _target(tmp_path, "empty")
    run_to_end(start_ingest(spark, store, target, drain=True))
    assert batch_row_counts(spark, target).collect() == [] and not spark.catalog.tableExists(target.table)
    assert not glob.glob(f"{target.location}/topic=*")


def test_partition_filter_reaches_the_scan(spark, tmp_path):
    folder = data_dir("sf0.001")
    target = _target(tmp_path, "prune")
    run_to_end(start_ingest(spark, folder, target, glob="topic_records.parquet", drain=True))
    plan = spark.table(target.table).filter(F.col("date") == F.lit("2025-03-15").cast("date"))._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(date" in plan


def test_untagged_messages_land_as_unknown(spark, tmp_path):
    lines = tmp_path / "lines"
    lines.mkdir()
    # Made-up messages for the test.
    (lines / "part.txt").write_text(
        '{"event_id":"a","event_type":"item_viewed","timestamp":"2025-03-05T23:30:00-05:00","payload":{"user_id":1}}\n'
        "not json\n"
    )
    out = ingest_jobs.land_text_messages(spark, str(lines), f"raw.untagged_{os.getpid()}", str(tmp_path / "raw"))
    rows = sorted(out.select("event_id", "topic", F.col("date").cast("string")).collect(), key=str)
    assert [tuple(r) for r in rows] == [("a", "unknown", "2025-03-05"), (None, "unknown", None)]


def test_kafka_options():
    from eventlake.sources.topics import kafka_stream_options

    options = kafka_stream_options("broker:9092", starting="earliest", max_offsets_per_trigger=2000)
    assert options["subscribePattern"] == "item_.*"
    assert options["startingOffsets"] == "earliest"
    assert options["maxOffsetsPerTrigger"] == "2000"


def test_crash_between_write_and_commit_lands_rows_once(spark, tmp_path):
    folder = data_dir("sf0.001")
    store = str(tmp_path / "store")
    read_table(spark, folder, "topic_records").coalesce(1).write.parquet(store)
    target = _target(tmp_path, "crash")
    run_to_end(start_ingest(spark, store, target, drain=True))
    landed = _rows(spark.table(target.table))
    # Simulate a crash after the batch's files were written but before the
    # query recorded the batch as committed: drop the commit entries this test's
    # own checkpoint holds, then restart on it.
    commits = tmp_path / "cp" / "commits"
    for entry in list(commits.iterdir()):
        entry.unlink()
    run_to_end(start_ingest(spark, store, target, drain=True))
    assert _rows(spark.table(target.table)) == landed
