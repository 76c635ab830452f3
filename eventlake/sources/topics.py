"""Topic record sources: the broker log as batch or stream, subscription and start floors.

A topic source delivers records shaped like Spark's Kafka source (key, value,
topic, partition, offset, timestamp, timestampType).  Offline, Parquet files of
that shape stand in for the broker; with a broker the same functions apply to
``spark.readStream.format("kafka")`` output.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.runtime import broadcast_if_small, is_folder
from eventlake.schema import SUBSCRIBE_PATTERN, TOPIC_RECORD_SCHEMA

RECORD_KEY = ("topic", "partition", "offset")
# When a stream read a record; its watermark runs on this, so the order in which files arrive does not matter.
READ_TIME = "_read_at"


def record_log(spark: SparkSession, tables_dir: str, table: str = "topic_records") -> dict[str, str | None]:
    """Where to stream a record table from: its own folder, or the folder around its single file."""
    own = f"{tables_dir.rstrip('/')}/{table}.parquet"
    return {"path": own, "glob": None} if is_folder(spark, own) else {"path": tables_dir, "glob": f"{table}.parquet"}


def read_topic_records(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """Read retained topic records as a bounded DataFrame.

    ``path`` is a folder (or file) of Kafka-shaped Parquet records; ``glob``
    optionally picks files inside the folder by name.
    """
    reader = spark.read.schema(TOPIC_RECORD_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(path)


def read_topic_stream(
    spark: SparkSession,
    path: str,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read topic records as an unbounded stream: new files in ``path`` are new records.

    ``max_files_per_trigger`` bounds the work of one micro-batch, the file
    counterpart of Kafka's ``maxOffsetsPerTrigger``.
    """
    reader = spark.readStream.schema(TOPIC_RECORD_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def kafka_stream_options(
    bootstrap_servers: str,
    pattern: str = SUBSCRIBE_PATTERN,
    starting: str = "latest",
    max_offsets_per_trigger: int | None = None,
) -> dict[str, str]:
    """Options for ``spark.readStream.format("kafka")`` that subscribe the way this package does.

    ``starting`` (``latest`` or ``earliest``) applies to the first start only,
    after which the checkpoint decides.  ``max_offsets_per_trigger``
    bounds the records of one micro-batch, so a backlog is drained in
    batches of a known size.
    """
    options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribePattern": pattern,
        "startingOffsets": starting,
        "failOnDataLoss": "true",
    }
    if max_offsets_per_trigger:
        options["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return options


def read_kafka_stream(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    """Subscribe to a Kafka broker; the records have the same columns as the offline log."""
    return spark.readStream.format("kafka").options(**options).load()


def _literal_prefix(pattern: str) -> str | None:
    match = re.fullmatch(r"([A-Za-z0-9_\-]+)\.\*", pattern)
    return match.group(1) if match else None


def topic_matches(pattern: str = SUBSCRIBE_PATTERN, topic: str = "topic"):
    """True when the whole topic name matches ``pattern`` (case-sensitive), as Kafka subscribes."""
    condition = F.col(topic).rlike(f"^(?:{pattern})$")
    prefix = _literal_prefix(pattern)
    if prefix is not None:
        # A plain prefix test can be pushed to the Parquet scan and prunes row groups.
        condition = F.col(topic).startswith(prefix) & condition
    return condition


def subscribe_topic_pattern(records: DataFrame, pattern: str = SUBSCRIBE_PATTERN) -> DataFrame:
    """Keep records whose whole topic name matches the subscription pattern."""
    return records.filter(topic_matches(pattern))


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset): a record delivered twice at one position counts once."""
    return records.dropDuplicates(list(RECORD_KEY))


def distinct_records_stream(records: DataFrame, delay: str = "1 hour") -> DataFrame:
    """Streaming counterpart of :func:`distinct_records` with bounded state.

    A position is remembered for ``delay`` after it was read.  Records are never
    late, whatever their broker time; a copy read after the delay counts again.
    """
    return records.withColumn(READ_TIME, F.current_timestamp()).withWatermark(READ_TIME, delay).dropDuplicatesWithinWatermark(list(RECORD_KEY))


def offset_floors(start_offsets: DataFrame) -> DataFrame:
    """Saved starting floors, one per (topic, partition)."""
    return start_offsets.groupBy("topic", "partition").agg(F.max("offset").alias("floor_offset"))


def start_from_offsets(records: DataFrame, start_offsets: DataFrame | None) -> DataFrame:
    """Keep records at or past the saved floor of their (topic, partition).

    Pairs without a floor keep all their records; a floor beyond the last offset
    keeps none.  The floors have one row per topic partition, so they are
    broadcast after a size check and the record side is never shuffled.
    """
    if start_offsets is None:
        return records
    floors = broadcast_if_small(offset_floors(start_offsets))
    joined = records.join(floors, on=["topic", "partition"], how="left")
    return joined.filter(F.col("offset") >= F.coalesce(F.col("floor_offset"), F.lit(0))).drop("floor_offset")
