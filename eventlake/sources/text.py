"""Untagged message sources: event JSON text that arrives without topic metadata."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_text_messages(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of text files, one message per line, as a ``value`` column of text."""
    return spark.read.text(path)


def read_text_message_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a folder of text files, one message per line; new files are new messages."""
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)
