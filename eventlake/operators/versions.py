"""Partitioned tables whose content changes in one step, however many partitions a job replaces.

The table's name is a view over its latest version.  A version is an external table
whose partitions lie in folders of any age: a job writes the partitions it replaces
to a new folder, declares a version of these and all untouched folders, and then
points the view at it, which is a single change of the catalog.  A job that fails
before leaves the old version as it was; readers never see half of a change.

Files of earlier versions stay where they are until their owner removes them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from eventlake.operators.catalog import create_namespace, create_table, partition_spec

VERSION, LOCATION, PARTITIONS = "eventlake.version", "eventlake.location", "eventlake.partitions"


def _properties(spark: SparkSession, name: str) -> dict[str, str]:
    return {row.key: row.value for row in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}


def is_versioned(spark: SparkSession, name: str) -> bool:
    """Whether a table was made by :func:`create_versioned_table`."""
    return spark.catalog.tableExists(name) and VERSION in _properties(spark, name)


def partition_folders(table: DataFrame, depth: int) -> dict[str, str]:
    """The folder of each partition, by its name such as ``date=2025-03-01``."""
    folders = {unquote(file.rsplit("/", 1)[0]) for file in table.inputFiles()}  # given as addresses
    return {"/".join(folder.rsplit("/", depth)[1:]): folder for folder in folders}


def _publish(spark: SparkSession, name: str, schema: StructType, partition_by: tuple[str, ...], location: str, folders: Iterable[tuple[str, str]]) -> None:
    tag = uuid.uuid4().hex[:12]
    version = f"{name}__{tag}"
    create_table(spark, version, schema, partition_by, f"{location}/version-{tag}")
    if parts := [f"PARTITION ({partition_spec(partition)}) LOCATION '{folder}'" for partition, folder in sorted(folders)]:
        spark.sql(f"ALTER TABLE {version} ADD " + " ".join(parts))
    properties = {VERSION: version, LOCATION: location, PARTITIONS: ",".join(partition_by)}
    listed = ", ".join(f"'{key}' = '{value}'" for key, value in properties.items())
    spark.sql(f"CREATE OR REPLACE VIEW {name} TBLPROPERTIES ({listed}) AS SELECT * FROM {version}")


def create_versioned_table(spark: SparkSession, name: str, schema: StructType, partition_by: tuple[str, ...], location: str) -> None:
    """Declare an empty versioned table, unless a table of this name exists."""
    create_namespace(spark, name.split(".")[-2] if "." in name else "default")
    if not spark.catalog.tableExists(name):
        _publish(spark, name, schema, partition_by, location.rstrip("/"), [])


def replace_partitions(spark: SparkSession, name: str, rows: DataFrame, emptied: Iterable[str] = ()) -> None:
    """Replace all partitions that ``rows`` belong to, and ``emptied`` ones such as ``date=2025-03-01``, in one step.

    ``rows`` may be computed from the table itself.
    """
    properties, schema = _properties(spark, name), spark.table(name).schema
    partition_by, location = tuple(properties[PARTITIONS].split(",")), properties[LOCATION]
    written = f"{location}/data-{uuid.uuid4().hex[:12]}"
    rows.select(*schema.names).hint("rebalance", *partition_by).write.partitionBy(*partition_by).option("compression", "snappy").parquet(written)
    new = partition_folders(spark.read.schema(schema).parquet(written), len(partition_by))
    old = partition_folders(spark.table(properties[VERSION]), len(partition_by))
    kept = {partition: folder for partition, folder in old.items() if partition not in set(emptied)}
    _publish(spark, name, schema, partition_by, location, (kept | new).items())
    spark.sql(f"DROP TABLE {properties[VERSION]}")
