"""Number the rows of a table in a given order, without gathering them in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlake.runtime import cut_lineage

_ROW_BITS = (1 << 33) - 1


def with_positions(rows: DataFrame, *order: str, name: str = "position") -> DataFrame:
    """Rows with their place in ascending order of some columns, from 0; equal rows follow each other.

    The rows are sorted in ranges and written; only the number of rows in each
    range meets in one task.
    """
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = placed.withColumn("_range", F.spark_partition_id()).withColumn("_row", F.monotonically_increasing_id().bitwiseAND(F.lit(_ROW_BITS)))
    placed = cut_lineage(rows.sparkSession, placed, "positions")
    sizes = placed.groupBy("_range").agg(F.count("*").alias("n"))
    before = sizes.select("_range", (F.sum("n").over(Window.orderBy("_range")) - F.col("n")).alias("_before"))
    numbered = placed.join(F.broadcast(before), "_range").withColumn(name, F.col("_before") + F.col("_row"))
    return numbered.drop("_range", "_row", "_before")
