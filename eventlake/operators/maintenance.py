"""Upkeep of event tables: merge small files, and erase what given users left.

Both rewrite whole partitions of the raw table into new folders and then point the
table's partitions at these, each in one change of the catalog: readers see a
partition either before or after, and a job that fails part-way loses and repeats
no row.  Batches that land afterwards go to the new folders.  Run these jobs while
no ingest batch is just being moved into the table.

The old files are no longer in use; their owner can remove them.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.operators.catalog import partition_spec
from eventlake.operators.sinks import DEFAULT_COMPRESSION, file_layout, replace_date_partitions
from eventlake.operators.versions import partition_folders
from eventlake.runtime import broadcast_if_small, cut_lineage
from eventlake.schema import RAW_PARTITION_COLUMNS

REWRITTEN = "_rewritten"
ROWS_PER_FILE = 500_000


def _same_partition(other: str) -> Column:
    """Join condition with a table whose partition columns end with ``other``; null dates are equal."""
    conditions = [F.col(name).eqNullSafe(F.col(f"{name}{other}")) for name in RAW_PARTITION_COLUMNS]
    return conditions[0] & conditions[1]


def rewrite_partitions(spark: SparkSession, table: str, location: str, partitions: DataFrame, keep: Column | None = None, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write the given ``partitions`` (their columns and ``rows``) of a raw table anew, in as few files as ``rows_per_file`` allows."""
    chosen = partitions.select(*[F.col(name).alias(f"{name}_") for name in RAW_PARTITION_COLUMNS], F.floor(F.col("rows") / rows_per_file).alias("more"))
    chosen = cut_lineage(spark, chosen, "partitions")
    rows = spark.table(table)
    columns = rows.columns
    found = rows.join(broadcast_if_small(chosen), _same_partition("_"))
    found = found.where(keep) if keep is not None else found
    file = F.pmod(F.xxhash64("event_id", "timestamp", "payload"), F.col("more") + 1)
    written = f"{location.rstrip('/')}/{REWRITTEN}/{uuid.uuid4().hex[:12]}"
    found = found.withColumn("file", file).repartition(*RAW_PARTITION_COLUMNS, "file").select(columns)
    found.write.partitionBy(*RAW_PARTITION_COLUMNS).option("compression", DEFAULT_COMPRESSION).option("maxRecordsPerFile", 0).parquet(written)
    new = partition_folders(spark.read.schema(rows.schema).parquet(written), len(RAW_PARTITION_COLUMNS))
    for partition, folder in new.items():
        spark.sql(f"ALTER TABLE {table} PARTITION ({partition_spec(partition)}) SET LOCATION '{folder}'")
    if keep is not None:  # some may have no row left
        empty = chosen.join(spark.read.schema(rows.schema).parquet(written).select(*RAW_PARTITION_COLUMNS).distinct(), _same_partition("_"), "left_anti")
        for row in empty.collect():
            date = "NULL" if row["date_"] is None else f"'{row['date_']}'"
            topic = "NULL" if row["topic_"] is None else "'" + row["topic_"].replace("\\", "\\\\").replace("'", "\\'") + "'"
            spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION (topic = {topic}, date = {date})")
    spark.catalog.refreshTable(table)


def compact_table(spark: SparkSession, table: str, location: str, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Merge the files of all partitions of a raw table that have more than they need; running it again changes nothing.

    Returns ``rows``, ``files_before`` and ``files_after`` per topic and date.
    """
    before = cut_lineage(spark, file_layout(spark.table(table)), "layout")
    many = before.where(F.col("files") > 1 + F.floor(F.col("rows") / rows_per_file))
    if not many.isEmpty():
        rewrite_partitions(spark, table, location, many, rows_per_file=rows_per_file)
    after = file_layout(spark.table(table)).select("topic", "date", F.col("files").alias("files_after"))
    before = before.select(F.col("topic").alias("topic_"), F.col("date").alias("date_"), "rows", F.col("files").alias("files_before"))
    return after.join(before, _same_partition("_")).select("topic", "date", "rows", "files_before", "files_after")


def erase_users(spark: SparkSession, raw_table: str, raw_location: str, silver_table: str, user_ids: Sequence[int]) -> DataFrame:
    """Erase all events of some users from the raw and the silver table; returns the rows ``erased`` and ``kept`` per layer and date.

    Only partitions that hold such rows are rewritten.  Their records do not come
    back when the log is read again, as their positions count as landed.
    """

    def of_users(column: str) -> Column:
        return F.coalesce(F.col(column).isin(*user_ids), F.lit(False))

    def counts(table: str, users: Column, *keys: str) -> DataFrame:
        erased = F.count_if(users).alias("erased")
        return cut_lineage(spark, spark.table(table).groupBy(*keys).agg(erased, (F.count("*") - F.count_if(users)).alias("kept")), "erased")

    raw = counts(raw_table, of_users("payload.user_id"), *RAW_PARTITION_COLUMNS)
    silver = counts(silver_table, of_users("user_id"), "date")
    affected = raw.where("erased > 0").withColumn("rows", F.col("kept"))
    if not affected.isEmpty():
        rewrite_partitions(spark, raw_table, raw_location, affected, keep=~of_users("payload.user_id"))
    if dates := [row.date for row in silver.where("erased > 0").select("date").collect()]:
        left = spark.table(silver_table).where(F.col("date").isin(*dates) & ~of_users("user_id"))
        replace_date_partitions(spark, left, silver_table, dates)
    raw = raw.groupBy("date").agg(F.sum("erased").alias("erased"), F.sum("kept").alias("kept"))
    layers = [layer.select(F.lit(name).alias("layer"), "date", "erased", "kept") for name, layer in (("raw", raw), ("silver", silver))]
    return layers[0].union(layers[1])
