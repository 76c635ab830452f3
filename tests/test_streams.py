"""Stream jobs end equal to their batch counterparts when the log arrives over several micro-batches."""

from __future__ import annotations

from conftest import data_dir
from pyspark.sql import functions as F
from eventlake.operators.ingest import records_to_raw
from eventlake.operators.validate import with_reject_reason
from eventlake.runtime import read_table
from eventlake.sources.topics import distinct_records, subscribe_topic_pattern
from eventlake.streaming.ingest import run_to_end


def _store(spark, tmp_path, parts=3):
    records = read_table(spark, data_dir("odd"), "topic_records")
    store = str(tmp_path / "store")
    bounds = records.agg(F.min("timestamp"), F.max("timestamp")).first()
    step = (bounds[1] - bounds[0]) / parts
    for i in range(parts):
        part = records.filter(F.col("timestamp") >= F.lit(bounds[0] + step * i))
        if i < parts - 1:
            part = part.filter(F.col("timestamp") < F.lit(bounds[0] + step * (i + 1)))
        part.coalesce(1).write.parquet(store, mode="append")
    return store, records


def _batch_landed(records):
    return records_to_raw(distinct_records(subscribe_topic_pattern(records)))


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_skip_empty_batch_writes_only_batches_with_rows(spark, tmp_path):
    from eventlake.streaming.sinks import checkpoint_resume, micro_batch_sink, skip_empty_batch, trigger_stream

    src = tmp_path / "src"
    spark.createDataFrame([(1,), (2,)], "n int").coalesce(1).write.parquet(str(src), mode="append")
    spark.createDataFrame([(-1,)], "n int").coalesce(1).write.parquet(str(src), mode="append")
    seen = []

    def write(batch, batch_id):
        seen.append((batch_id, batch.count()))

    stream = spark.readStream.schema("n int").option("maxFilesPerTrigger", "1").parquet(str(src)).filter("n > 0")
    writer = checkpoint_resume(micro_batch_sink(stream, skip_empty_batch(write)), str(tmp_path / "cp"))
    run_to_end(trigger_stream(writer, drain=True).start())
    assert [rows for _, rows in seen] == [2]
