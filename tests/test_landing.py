"""Several writers of one event table: every record lands once, in whatever order they run and fail; all messages are made up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from eventlake.plans.ingest_jobs import new_target
from eventlake.schema import RAW_SCHEMA, TOPIC_RECORD_SCHEMA
from eventlake.streaming import landing
from eventlake.streaming.ingest import IngestTarget, batch_row_counts, run_to_end, start_ingest
from eventlake.streaming.landing import TableWriter, join_ranges


def records(spark, first: int, last: int, partition: int = 0):
    """Messages at the offsets ``first`` to ``last`` of one topic partition."""
    message = F.format_string('{"event_id":"%d-%d","timestamp":"2025-03-0%d"}', F.lit(partition), "id", F.col("id") % 3 + 1)
    rows = spark.range(first, last + 1, 1, 2).select(
        F.lit(None).cast("binary"), message.cast("binary"), F.lit("item_liked"), F.lit(partition), "id", F.timestamp_seconds("id"), F.lit(0)
    )
    return rows.toDF(*TOPIC_RECORD_SCHEMA.names)


def offer(rows, store: str) -> None:
    rows.coalesce(1).write.mode("append").parquet(store)


def landed(spark, target) -> list[str]:
    return sorted(row.event_id or "" for row in spark.table(target.table).collect())


def ids(*ranges: tuple[int, int], partition: int = 0) -> list[str]:
    return sorted(f"{partition}-{offset}" for first, last in ranges for offset in range(first, last + 1))


def ingest(spark, store, target, **options):
    return run_to_end(start_ingest(spark, store, target, drain=True, max_files_per_trigger=1, **options))


def test_ranges_are_joined_where_they_touch(spark):
    rows = [("a", 0, 3), ("a", 4, 4), ("a", 10, 11), ("a", 6, 9), ("b", 5, 5), ("b", 7, 7)]
    joined = join_ranges(spark.createDataFrame(rows, "key string, first long, last long"), "key").collect()
    assert sorted(map(tuple, joined)) == [("a", 0, 4), ("a", 6, 11), ("b", 5, 5), ("b", 7, 7)]


def test_copies_read_later_and_new_checkpoints_add_nothing(spark, tmp_path):
    store, target = f"{tmp_path}/store", new_target(spark, "writers")
    offer(records(spark, 0, 39), store)
    offer(records(spark, 30, 59).union(records(spark, 50, 59)), store)
    ingest(spark, store, target)
    assert landed(spark, target) == ids((0, 59))
    offer(records(spark, 5, 8), store)
    offer(records(spark, 70, 79), store)
    ingest(spark, store, target)
    assert landed(spark, target) == ids((0, 59), (70, 79))
    assert sorted(row.rows for row in batch_row_counts(spark, target).collect()) == [10, 20, 40]
    offer(records(spark, 60, 69), store)
    moved = IngestTarget(target.table, target.location, f"{target.checkpoint}-new")
    for at in (moved, target, moved):
        ingest(spark, store, at)
        assert landed(spark, target) == ids((0, 79))


def test_batch_jobs_land_beside_a_stream_once(spark, tmp_path):
    store, target = f"{tmp_path}/store", new_target(spark, "beside")
    raw = spark.createDataFrame([("old", None, "x", None, "it's=1/2", None), ("old", None, "x", None, "item_liked", None)], RAW_SCHEMA)
    for _ in range(2):
        TableWriter(spark, target.table, target.location, "backfill").land_once(raw)
        offer(records(spark, 0, 4), store)
        ingest(spark, store, target)
        assert landed(spark, target) == sorted([*ids((0, 4)), "old", "old"])
    assert spark.table(target.table).where("topic = \"it's=1/2\" AND date IS NULL").count() == 1


@pytest.mark.parametrize("step", ["move_files", "create_event_table", "add_partitions", "position_ranges"])
@pytest.mark.parametrize("same", [True, False])
def test_a_writer_that_fails_anywhere_loses_and_repeats_nothing(spark, tmp_path, monkeypatch, step, same):
    store, target = f"{tmp_path}/store", new_target(spark, "failing")
    offer(records(spark, 0, 9), store)
    run = getattr(landing, step)

    def fail_half_way(*args, **_):
        if step == "move_files":  # with one of its folders moved
            run(args[0], f"{args[1]}/topic=item_liked/date=2025-03-01", f"{args[2]}/topic=item_liked/date=2025-03-01")
        raise OSError("lost")

    with monkeypatch.context() as patch:
        patch.setattr(landing, step, fail_half_way)
        with pytest.raises(Exception, match="lost"):
            ingest(spark, store, target)
    offer(records(spark, 10, 19), store)
    ingest(spark, store, target if same else IngestTarget(target.table, target.location, f"{target.checkpoint}-new"))
    assert landed(spark, target) == ids((0, 19))


def test_a_location_of_the_stream_sink_is_refused(spark, tmp_path):
    (tmp_path / "raw" / "_spark_metadata").mkdir(parents=True)
    with pytest.raises(ValueError, match="file sink"):
        TableWriter(spark, "raw.refused", f"{tmp_path}/raw", "job")
