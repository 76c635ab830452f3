"""Land batches of rows in one event table from any number of writers, every row once.

A batch is first written to a folder of its own below the table's location, where
readers don't look.  Once that is complete, its files are moved to the table's
partitions, one by one.  A move that was interrupted is taken up again by the same
writer or by the next one that starts, so a batch lands whole and only once.

Rows of a topic log keep their broker position in the files, beside the columns
that the table declares.  With every batch, its writer saves which positions it
has landed so far, as ranges: a few per topic partition, however many records there
are.  A record that is read again, by any writer and however late, is left out.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from eventlake.operators.catalog import add_partitions, create_event_table
from eventlake.operators.maintenance import REWRITTEN
from eventlake.operators.sinks import file_options
from eventlake.operators.versions import partition_folders
from eventlake.runtime import broadcast_if_small, child_folders, is_complete, move_files, remove_folder
from eventlake.schema import RAW_PARTITION_COLUMNS

STAGED, LANDED, SINK_LOG = "_landing", "_landed", "_spark_metadata"
LOG_PARTITION = ("topic", "partition")
RANGE_SCHEMA = "topic string, partition int, first long, last long"
# Positions of one topic partition that one task joins to ranges.
_BLOCK = 1_000_000


def join_ranges(ranges: DataFrame, *keys: str) -> DataFrame:
    """Ranges ``first`` to ``last`` per key, none of which overlap, with those that touch made one."""
    sorted_ranges = ranges.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("r"))
    starts = F.filter("r", lambda x, i: (i == 0) | (F.get("r", i - 1)["last"] < x["first"] - 1))["first"]
    ends = F.filter("r", lambda x, i: (i == F.size("r") - 1) | (F.get("r", i + 1)["first"] > x["last"] + 1))["last"]
    return sorted_ranges.select(*keys, F.inline(F.arrays_zip(starts.alias("first"), ends.alias("last"))))


def position_ranges(positions: DataFrame) -> DataFrame:
    """The offsets of each topic partition as ranges that end with blocks of offsets, so that no task holds a whole partition's."""
    offset = F.col("offset")
    blocks = positions.select(*LOG_PARTITION, F.floor(offset / _BLOCK).alias("block"), offset.alias("first"), offset.alias("last"))
    return join_ranges(blocks, *LOG_PARTITION, "block").drop("block")


def without_landed(records: DataFrame, landed: DataFrame | None) -> DataFrame:
    """Records whose position lies in none of the landed ranges."""
    if landed is None:
        return records
    ranges = broadcast_if_small(landed.select(F.col("topic").alias("_topic"), F.col("partition").alias("_partition"), "first", "last"))
    return records.join(ranges, F.expr("topic = _topic AND partition = _partition AND offset BETWEEN first AND last"), "left_anti")


class TableWriter:
    """One of the writers of an event table: an ingest query, or a batch job by its name.

    Ingests of the same log may follow each other in any way, also on new
    checkpoints, but shouldn't run at the same time: if two save their positions
    in the same instant, neither sees the other's.
    """

    def __init__(self, spark: SparkSession, table: str, location: str, name: str, fmt: str = "parquet"):
        self.spark, self.table, self.location, self.name, self.fmt = spark, table, location.rstrip("/"), name, fmt
        self.made: list[str] = []  # folders of this run's batches, the latest last
        if SINK_LOG in child_folders(spark, self.location):
            raise ValueError(f"{location} was written by a stream's own file sink, which hides what others write: copy its rows to a new location")
        for writer in child_folders(spark, f"{self.location}/{LANDED}"):
            for batch in self._batches(writer):
                self._publish(f"{self.location}/{STAGED}/{writer}/batch={batch}")

    def _saved(self, writer: str, batch: int) -> str:
        return f"{self.location}/{LANDED}/{writer}/upto={batch}"

    def _batches(self, writer: str) -> list[int]:
        """Batches of a writer whose positions are saved, the latest last."""
        found = sorted(int(name.removeprefix("upto=")) for name in child_folders(self.spark, f"{self.location}/{LANDED}/{writer}"))
        return [batch for batch in found if is_complete(self.spark, self._saved(writer, batch))]

    def _latest(self) -> dict[str, int]:
        """The latest batch of every writer that lands records of a log."""
        batches = {writer: self._batches(writer) for writer in child_folders(self.spark, f"{self.location}/{LANDED}")}
        return {writer: found[-1] for writer, found in batches.items() if found}

    def _ranges(self, latest: dict[str, int]) -> DataFrame | None:
        """The positions landed up to these batches; null if there are none."""
        paths = [self._saved(writer, batch) for writer, batch in latest.items()]
        return self.spark.read.schema(RANGE_SCHEMA).parquet(*paths) if paths else None

    def _stage(self, rows: DataFrame, folder: str, options: dict[str, str]) -> int:
        counted = Observation()
        writer = rows.observe(counted, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").format(self.fmt)
        writer.partitionBy(*RAW_PARTITION_COLUMNS).options(**options).save(folder)
        return counted.get["rows"]

    def _publish(self, folder: str) -> None:
        """Move the files of a complete batch to the table's partitions, which show them to readers."""
        # Partitions that were rewritten lie in other folders.
        rewritten = REWRITTEN in child_folders(self.spark, self.location)
        moved = partition_folders(self.spark.table(self.table), len(RAW_PARTITION_COLUMNS)) if rewritten else {}
        if partitions := move_files(self.spark, folder, self.location, moved):
            create_event_table(self.spark, self.table, self.location, self.fmt)
            add_partitions(self.spark, self.table, partitions)

    def land_once(self, rows: DataFrame, options: dict[str, str] | None = None) -> None:
        """Land the rows of a batch job; running it again under the same name adds nothing."""
        folder = f"{self.location}/{STAGED}/{self.name}/batch=0"
        if not is_complete(self.spark, folder):
            self._stage(rows, folder, options or file_options())
        self._publish(folder)

    def land_new(self, rows: DataFrame) -> int:
        """Land those rows with a ``partition`` and an ``offset`` that haven't landed yet, as the next batch; returns their number."""
        done = self._batches(self.name)
        return self.land_records(lambda landed: without_landed(rows, landed), done[-1] + 1 if done else 0)

    def land_records(self, make_rows: Callable[[DataFrame | None], DataFrame], batch: int, options: dict[str, str] | None = None) -> int:
        """Land a batch of log records; returns the number of its rows.

        ``make_rows`` gets the ranges landed so far, and returns the other rows
        with their ``partition`` and ``offset``.  A batch without rows leaves nothing.
        """
        folder, saved = f"{self.location}/{STAGED}/{self.name}/batch={batch}", self._saved(self.name, batch)
        while not is_complete(self.spark, saved):
            latest = self._latest()
            n_rows = self._stage(make_rows(self._ranges(latest)), folder, options or file_options())
            if not n_rows:
                return 0
            if self._latest() == latest:  # else another writer has landed records in the meantime
                files = self.spark.read.schema("topic string, partition int, offset long").format(self.fmt).load(folder)
                own = self._ranges({writer: upto for writer, upto in latest.items() if writer == self.name})
                new = position_ranges(files)
                ranges = join_ranges(new.union(own) if own else new, *LOG_PARTITION)
                ranges.withColumn("batch_rows", F.lit(n_rows).cast("long")).coalesce(1).write.mode("overwrite").parquet(saved)
                self.made += [folder, saved]
        self._publish(folder)
        while len(self.made) > 4:  # other writers may still read the positions of the batch before
            remove_folder(self.spark, self.made.pop(0))
        return self.spark.read.schema("batch_rows long").parquet(saved).first()[0]
