"""Generic streaming sink helpers: batch callbacks, empty-batch skipping, triggers, checkpoints, file sinks."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

BatchWriter = Callable[[DataFrame, int], None]


def skip_empty_batch(write: BatchWriter) -> BatchWriter:
    """Wrap a batch writer so that a micro-batch without rows writes nothing and creates nothing."""

    def write_non_empty(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            write(batch, batch_id)

    return write_non_empty


def micro_batch_sink(stream: DataFrame, write: BatchWriter, output_mode: str = "append") -> DataStreamWriter:
    """Hand each micro-batch and its id to a batch writer.

    A batch may be replayed after a failure, so ``write`` must be idempotent
    for a given batch id (for example, overwrite a directory keyed by it).
    """
    return stream.writeStream.outputMode(output_mode).foreachBatch(write)


def checkpoint_resume(writer: DataStreamWriter, checkpoint: str) -> DataStreamWriter:
    """Keep the query's progress in ``checkpoint``; a restart continues after the last committed batch."""
    return writer.option("checkpointLocation", checkpoint)


def trigger_stream(writer: DataStreamWriter, interval: str = "10 seconds", drain: bool = False) -> DataStreamWriter:
    """Run a batch every ``interval``, or, with ``drain``, everything available now and then stop."""
    return writer.trigger(availableNow=True) if drain else writer.trigger(processingTime=interval)


SALT_COLUMN = "_write_salt"


# Offsets of sixteen broker partitions that one task writes to a directory, so writers grow with the traffic.
OFFSETS_PER_WRITER = 100_000


def position_block(offsets: int = OFFSETS_PER_WRITER) -> Column:
    """The block of broker positions that a record belongs to."""
    return F.struct(F.floor(F.col("partition") / 16), F.floor(F.col("offset") / offsets))


def cluster_for_write(df: DataFrame, keys: Sequence[str], salt: Column) -> DataFrame:
    """Cluster rows by partition ``keys`` and a ``salt`` before a file sink.

    Streaming micro-batches get no adaptive rebalancing, so without this every
    task writes one file into every directory it holds rows for.  With it each
    directory receives at most one file per value of the salt and batch, and as
    many tasks write it.
    """
    return df.withColumn(SALT_COLUMN, salt).repartition(*[F.col(k) for k in keys], F.col(SALT_COLUMN)).drop(SALT_COLUMN)


def start_file_sink(
    df: DataFrame,
    path: str,
    checkpoint: str,
    partition_by: Sequence[str],
    drain: bool = False,
    interval: str = "10 seconds",
    fmt: str = "parquet",
) -> StreamingQuery:
    """Append a stream to files at ``path`` with Spark's exactly-once file sink."""
    writer = df.writeStream.outputMode("append").format(fmt).partitionBy(*partition_by)
    return trigger_stream(checkpoint_resume(writer, checkpoint), interval, drain).start(path)
