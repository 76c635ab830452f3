"""Sinks: appending and replacing partitions of tables, file layout checks.

Writers follow the raw table's layout: ``topic=.../date=...`` directories,
Snappy-compressed Parquet, and a cap on rows per file so that readers can split
work evenly.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F

from eventlake.operators import versions
from eventlake.runtime import session_conf
from eventlake.schema import RAW_PARTITION_COLUMNS

DEFAULT_MAX_RECORDS_PER_FILE = 1000
DEFAULT_COMPRESSION = "snappy"


def partition_by_topic_date(writer: DataFrameWriter) -> DataFrameWriter:
    """Lay files out as ``topic=.../date=...`` directories."""
    return writer.partitionBy(*RAW_PARTITION_COLUMNS)


def compress_files(writer: DataFrameWriter, codec: str = DEFAULT_COMPRESSION) -> DataFrameWriter:
    """Compress the data files with ``codec``."""
    return writer.option("compression", codec)


def cap_rows_per_file(writer: DataFrameWriter, n: int = DEFAULT_MAX_RECORDS_PER_FILE) -> DataFrameWriter:
    """Start a new file after ``n`` rows."""
    return writer.option("maxRecordsPerFile", str(n))


def file_options(
    max_records_per_file: int = DEFAULT_MAX_RECORDS_PER_FILE, compression: str = DEFAULT_COMPRESSION
) -> dict[str, str]:
    """Writer options shared by batch and streaming writes of event tables."""
    return {"maxRecordsPerFile": str(max_records_per_file), "compression": compression}


def append_table(
    df: DataFrame,
    table: str,
    fmt: str = "parquet",
    partition_by: Sequence[str] = RAW_PARTITION_COLUMNS,
    max_records_per_file: int = DEFAULT_MAX_RECORDS_PER_FILE,
    compression: str = DEFAULT_COMPRESSION,
) -> None:
    """Append rows to a catalog table, creating it on first write.

    The rows are first rebalanced by the partition columns (an adaptive
    execution hint that clusters each directory's rows, splits hot directories
    over several tasks and merges small ones), so a directory gets a few
    well-sized files instead of one per task.
    """
    rows = df.hint("rebalance", *partition_by) if partition_by else df.hint("rebalance")
    writer = rows.write.mode("append").format(fmt).options(**file_options(max_records_per_file, compression))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(table)


def write_partitioned_table(
    df: DataFrame, table: str, location: str, partition_by: Sequence[str] = ("date",), fmt: str = "parquet"
) -> None:
    """Write a result as an external catalog table at ``location``, replacing its content."""
    (
        df.hint("rebalance", *partition_by)
        .write.mode("overwrite")
        .format(fmt)
        .partitionBy(*partition_by)
        .option("path", location)
        .option("compression", DEFAULT_COMPRESSION)
        .saveAsTable(table)
    )


def replace_date_partitions(spark: SparkSession, df: DataFrame, table: str, dates: Iterable) -> None:
    """Replace exactly the given ``date`` partitions of a table with the rows of ``df``.

    Days with rows are replaced by one dynamic partition overwrite, which never
    touches other days.  The dates it wrote are observed during that same
    write (no second pass over ``df``).  Dynamic overwrite leaves days without
    rows as they were, so each covered day that got no rows is then
    overwritten explicitly with an empty result.  ``df`` must hold only rows
    of the given dates (or undated rows); columns are matched by name.

    A versioned table (see :mod:`eventlake.operators.versions`) changes in one
    step; in a plain one, a failure can leave some days replaced and others not.
    """
    dates = sorted({str(d) for d in dates})
    if versions.is_versioned(spark, table):
        versions.replace_partitions(spark, table, df, [f"date={d}" for d in dates])
        return
    target = spark.table(table)
    seen = Observation(f"dates_written_{uuid.uuid4().hex[:8]}")
    clustered = df.select(*target.columns).hint("rebalance", "date")
    rows = clustered.observe(seen, F.collect_set(F.col("date").cast("string")).alias("dates"))
    # insertInto takes the overwrite mode from the session, not from writer options.
    with session_conf(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
        rows.write.insertInto(table, overwrite=True)
    written = set(seen.get.get("dates") or [])
    empty_columns = ", ".join(
        f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in target.schema.fields if f.name != "date"
    )
    for d in dates:
        if d not in written:
            spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (date = DATE'{d}') SELECT {empty_columns} WHERE false")


def file_layout(table_or_df: DataFrame, partition_cols: Sequence[str] = RAW_PARTITION_COLUMNS) -> DataFrame:
    """Per partition directory: rows stored, number of data files and the largest file's row count.

    Row counts come from the hidden ``_metadata.file_path`` column, so the scan
    reads no data columns.
    """
    per_file = table_or_df.select(*partition_cols, F.col("_metadata.file_path").alias("file_path")).groupBy(
        *partition_cols, "file_path"
    ).agg(F.count(F.lit(1)).alias("file_rows"))
    return per_file.groupBy(*partition_cols).agg(
        F.sum("file_rows").cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("files"),
        F.max("file_rows").cast("bigint").alias("max_file_rows"),
    )


def warehouse_write_options(url: str, table: str, column_types: str | None = None, **extra: str) -> dict[str, str]:
    """JDBC options that load a flat result into a SQL warehouse table.

    ``createTableColumnTypes`` declares the column types instead of letting the
    driver guess them; ``truncate`` keeps the table definition on overwrite.
    """
    options = {"url": url, "dbtable": table, "truncate": "true", "isolationLevel": "READ_COMMITTED"}
    if column_types:
        options["createTableColumnTypes"] = column_types
    options.update(extra)
    return options


def load_warehouse(df: DataFrame, url: str, table: str, mode: str = "overwrite", column_types: str | None = None, **extra: str) -> None:
    """Load a flat result into a SQL warehouse table over JDBC."""
    df.write.format("jdbc").options(**warehouse_write_options(url, table, column_types, **extra)).mode(mode).save()
