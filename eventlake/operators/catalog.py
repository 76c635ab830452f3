"""Catalog operators: namespaces and the declared event tables.

The DDL is derived from the same ``StructType`` the parser uses, so the table
the stream writes to and the table analysts query cannot drift apart.  Tables
are external: their files live at an explicit location (any Hadoop URI).
"""

from __future__ import annotations

import contextlib
from collections.abc import Iterable, Iterator
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession

from eventlake.schema import RAW_SCHEMA, SILVER_SCHEMA, ddl_columns

# The folder name of a null partition value.
NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"


def create_namespace(spark: SparkSession, name: str = "raw") -> None:
    """Create a database if it does not exist; safe to repeat."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`")


def _namespace_of(table: str) -> str | None:
    parts = table.split(".")
    return parts[-2] if len(parts) > 1 else None


def create_table(
    spark: SparkSession,
    table: str,
    schema,
    partition_by: tuple[str, ...],
    location: str,
    fmt: str = "parquet",
) -> None:
    """Declare an external partitioned table at ``location`` if it does not exist."""
    namespace = _namespace_of(table)
    if namespace:
        create_namespace(spark, namespace)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({ddl_columns(schema)}) USING {fmt} "
        f"PARTITIONED BY ({', '.join(partition_by)}) LOCATION '{location}'"
    )


def create_event_table(spark: SparkSession, table: str, location: str, fmt: str = "parquet") -> None:
    """Declare the raw event table (nested payload, partitioned by topic and date); safe to repeat."""
    create_table(spark, table, RAW_SCHEMA, ("topic", "date"), location, fmt)


def partition_spec(folder: str) -> str:
    """The SQL partition that a folder such as ``topic=item_viewed/date=2025-03-01`` holds."""
    values = dict(part.split("=", 1) for part in folder.split("/"))
    texts = {name: unquote(value).replace("\\", "\\\\").replace("'", "\\'") for name, value in values.items()}
    return ", ".join(f"`{name}` = " + ("NULL" if text == NULL_FOLDER else f"'{text}'") for name, text in texts.items())


def add_partitions(spark: SparkSession, table: str, folders: Iterable[str]) -> None:
    """Make partition folders below a table's location part of it, in one change of the catalog."""
    # Declaring a known partition again could move it back to its first folder.
    known = {row.partition for row in spark.sql(f"SHOW PARTITIONS {table}").collect()}
    if new := sorted(set(folders) - known):
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS " + " ".join(f"PARTITION ({partition_spec(folder)})" for folder in new))
    spark.catalog.refreshTable(table)


def declare_existing_events(spark: SparkSession, table: str, location: str) -> None:
    """Declare the raw event table over partition folders that already exist, without touching their files.

    Running it again also takes up the folders that were added since.  A table of
    this name at another location is an error.
    """
    create_event_table(spark, table, location)
    known = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").first()["data_type"]
    if urlsplit(known).path.rstrip("/") != urlsplit(location).path.rstrip("/"):
        raise ValueError(f"{table} is declared at {known}, not at {location}")
    spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")


def create_silver_table(spark: SparkSession, table: str, location: str, fmt: str = "parquet") -> None:
    """Declare the staged event table, partitioned by date; safe to repeat."""
    create_table(spark, table, SILVER_SCHEMA, ("date",), location, fmt)


def list_namespaces(spark: SparkSession, like: str | None = None) -> DataFrame:
    """List databases, optionally filtered by a ``LIKE``-style pattern; a check that the catalog answers."""
    return spark.sql("SHOW DATABASES" + (f" LIKE '{like}'" if like else ""))


@contextlib.contextmanager
def use_namespace(spark: SparkSession, name: str) -> Iterator[None]:
    """Resolve unqualified table names in ``name`` for the duration of a block.

    Fails if the database does not exist; the previous current database is
    restored on exit, so a shared session is left as it was found.
    """
    previous = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(name)
    try:
        yield
    finally:
        spark.catalog.setCurrentDatabase(previous)
