"""The streaming ingest job: topic records to the raw event table.

Each micro-batch is subscribed (whole-name pattern), stripped of records that have
landed before, reduced to one record per broker position, cut at the saved start
floors, parsed, dated and landed (see :mod:`eventlake.streaming.landing`).  A batch
that is replayed after a crash, a restart on a new checkpoint and a copy of a record
that is read weeks later add nothing, and other jobs may land rows in the same table.

Rows are clustered by topic, date and block of broker positions before the write,
so a directory gets a few files per batch rather than one per task; the file cap
bounds file size.  Rows are counted as they are written, so every batch reads its
source once.
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlake.operators.catalog import create_event_table
from eventlake.operators.ingest import records_to_raw
from eventlake.operators.sinks import DEFAULT_COMPRESSION, DEFAULT_MAX_RECORDS_PER_FILE, file_options
from eventlake.runtime import child_folders, is_complete
from eventlake.schema import RAW_PARTITION_COLUMNS, SUBSCRIBE_PATTERN
from eventlake.sources.topics import (
    distinct_records,
    kafka_stream_options,
    read_kafka_stream,
    read_topic_stream,
    start_from_offsets,
    subscribe_topic_pattern,
)
from eventlake.streaming.landing import TableWriter, without_landed
from eventlake.streaming.sinks import (
    OFFSETS_PER_WRITER,
    BatchWriter,
    checkpoint_resume,
    cluster_for_write,
    micro_batch_sink,
    position_block,
    trigger_stream,
)

FLOOR_SCHEMA = "topic string, partition int, offset bigint"


@dataclass(frozen=True)
class IngestTarget:
    """Where an ingest stream lands: a catalog table at a location, and its own checkpoint."""

    table: str
    location: str
    checkpoint: str


def saved_floors(spark: SparkSession, checkpoint: str, start_offsets: DataFrame | None) -> DataFrame:
    """Start floors kept beside the checkpoint.

    On the first start the given floors (or none) are saved; on every restart
    the saved ones are used and the given ones ignored, so the checkpoint
    decides where a restarted stream resumes.
    """
    path = f"{checkpoint.rstrip('/')}.floors"
    if not is_complete(spark, path):
        # What an interrupted first start left behind holds the same floors, so appending is harmless.
        floors = start_offsets if start_offsets is not None else spark.createDataFrame([], FLOOR_SCHEMA)
        floors.select("topic", "partition", "offset").write.mode("append").parquet(path)
    return spark.read.schema(FLOOR_SCHEMA).parquet(path)


def _counts_folder(checkpoint: str) -> str:
    return f"{checkpoint.rstrip('/')}.rows"


def land_batches(
    spark: SparkSession,
    target: IngestTarget,
    floors: DataFrame | None,
    options: dict[str, str],
    fmt: str = "parquet",
    offsets_per_writer: int = OFFSETS_PER_WRITER,
) -> BatchWriter:
    """A ``foreachBatch`` function that lands topic records in the raw table and notes how many rows each batch added."""
    # The checkpoint tells one ingest query from another.
    name = f"ingest-{sha256(target.checkpoint.encode()).hexdigest()[:12]}"
    writer = TableWriter(spark, target.table, target.location, name, fmt)

    floors = None if floors is None or floors.isEmpty() else floors

    def land(records: DataFrame, batch_id: int) -> None:
        def rows(landed: DataFrame | None) -> DataFrame:
            taken = start_from_offsets(distinct_records(without_landed(records, landed)), floors)
            raw = records_to_raw(taken, keep=("partition", "offset"))
            return cluster_for_write(raw, RAW_PARTITION_COLUMNS, position_block(offsets_per_writer))

        if n_rows := writer.land_records(rows, batch_id, options):
            count = spark.range(1).select(F.lit(n_rows).cast("long").alias("rows"))
            count.write.mode("overwrite").parquet(f"{_counts_folder(target.checkpoint)}/batch_id={batch_id}")

    return land


def start_ingest(
    spark: SparkSession,
    path: str,
    target: IngestTarget,
    start_offsets: DataFrame | None = None,
    glob: str | None = None,
    drain: bool = False,
    interval: str = "10 seconds",
    max_files_per_trigger: int | None = None,
    max_records_per_file: int = DEFAULT_MAX_RECORDS_PER_FILE,
    compression: str = DEFAULT_COMPRESSION,
    pattern: str = SUBSCRIBE_PATTERN,
    fmt: str = "parquet",
    offsets_per_writer: int = OFFSETS_PER_WRITER,
) -> StreamingQuery:
    """Start the ingest stream into ``target`` and return the running query.

    ``drain=True`` reads everything available at start and then stops
    (a bounded backfill or first load); otherwise a batch runs every ``interval``.
    ``fmt`` is the file format of a new table, such as ``orc``.
    """
    records = read_topic_stream(spark, path, glob=glob, max_files_per_trigger=max_files_per_trigger)
    floors = saved_floors(spark, target.checkpoint, start_offsets)
    options = file_options(max_records_per_file, compression)
    return _start(spark, subscribe_topic_pattern(records, pattern), target, floors, drain, interval, options, fmt, offsets_per_writer)


def start_kafka_ingest(
    spark: SparkSession,
    bootstrap_servers: str,
    target: IngestTarget,
    start_offsets: DataFrame | None = None,
    drain: bool = False,
    interval: str = "10 seconds",
    max_offsets_per_trigger: int | None = None,
    max_records_per_file: int = DEFAULT_MAX_RECORDS_PER_FILE,
    compression: str = DEFAULT_COMPRESSION,
    fmt: str = "parquet",
    offsets_per_writer: int = OFFSETS_PER_WRITER,
) -> StreamingQuery:
    """The same ingest from a Kafka broker.

    With saved floors the first start reads from the earliest offset and the
    floors filter what it lands (Kafka's per-partition starting offsets would
    have to name every partition of every matching topic).  ``drain`` also reads
    from the earliest offset, and stops once it has all retained records.
    Otherwise a first start begins at the latest offset.
    """
    floors = saved_floors(spark, target.checkpoint, start_offsets) if start_offsets is not None else None
    starting = "earliest" if drain or floors is not None else "latest"
    options = kafka_stream_options(bootstrap_servers, starting=starting, max_offsets_per_trigger=max_offsets_per_trigger)
    records = subscribe_topic_pattern(read_kafka_stream(spark, options))
    return _start(spark, records, target, floors, drain, interval, file_options(max_records_per_file, compression), fmt, offsets_per_writer)


def _start(
    spark: SparkSession,
    records: DataFrame,
    target: IngestTarget,
    floors: DataFrame | None,
    drain: bool,
    interval: str,
    options: dict[str, str],
    fmt: str,
    offsets_per_writer: int,
) -> StreamingQuery:
    writer = micro_batch_sink(records, land_batches(spark, target, floors, options, fmt, offsets_per_writer))
    return trigger_stream(checkpoint_resume(writer, target.checkpoint), interval, drain).start()


def landed_table(spark: SparkSession, target: IngestTarget) -> DataFrame:
    """The raw table; it is declared first if no batch had a row yet."""
    create_event_table(spark, target.table, target.location)
    return spark.table(target.table)


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    """Wait for a draining query to finish; re-raise its failure if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def batch_row_counts(spark: SparkSession, target: IngestTarget) -> DataFrame:
    """``batch_id`` and ``rows`` of every micro-batch that landed rows, over all runs on the target's checkpoint."""
    folder = _counts_folder(target.checkpoint)
    if not child_folders(spark, folder):
        return spark.createDataFrame([], "batch_id bigint, rows bigint")
    return spark.read.parquet(folder).select(F.col("batch_id").cast("bigint"), "rows")
