"""Catalog operators and the column-level fallbacks of the ingest projection."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from eventlake.operators.catalog import create_event_table, create_namespace, declare_existing_events, list_namespaces, use_namespace
from eventlake.operators.ingest import default_event_date, default_topic, derive_event_date, flatten_envelope, parse_event_json
from eventlake.schema import RAW_SCHEMA


def test_namespace_is_created_once_and_listed(spark):
    name = f"ns_{os.getpid()}"
    create_namespace(spark, name)
    create_namespace(spark, name)
    assert [r[0] for r in list_namespaces(spark, name).collect()] == [name]


def test_event_table_declaration_matches_schema_and_is_repeatable(spark, tmp_path):
    table = f"raw.decl_{os.getpid()}"
    create_event_table(spark, table, str(tmp_path / "t"))
    create_event_table(spark, table, str(tmp_path / "t"))
    df = spark.table(table)
    assert [(f.name, f.dataType.simpleString()) for f in df.schema.fields] == [
        (f.name, f.dataType.simpleString()) for f in RAW_SCHEMA.fields
    ]
    parts = [c.name for c in spark.catalog.listColumns(table) if c.isPartition]
    assert parts == ["topic", "date"]


def test_existing_partition_folders_show_their_rows(spark, tmp_path):
    table, path = f"raw.found_{os.getpid()}", tmp_path / "found"
    columns = [F.lit(None).cast(f.dataType).alias(f.name) for f in RAW_SCHEMA.fields if f.name not in ("topic", "date")]

    def land(day):
        rows = spark.range(3).select(*columns, F.lit("item_viewed").alias("topic"), F.lit(day).cast("date").alias("date"))
        rows.write.mode("append").partitionBy("topic", "date").parquet(str(path))

    def files():
        return sorted((str(f), f.stat().st_mtime_ns) for f in path.rglob("part-*"))

    land("2025-03-01")
    land(None)
    before = files()
    for _ in range(2):
        declare_existing_events(spark, table, str(path))
        assert sorted(str(r["date"]) for r in spark.table(table).collect()) == ["2025-03-01"] * 3 + ["None"] * 3
    assert files() == before
    land("2025-03-02")
    declare_existing_events(spark, table, str(path))
    assert spark.table(table).count() == 9
    with pytest.raises(ValueError, match="is declared at"):
        declare_existing_events(spark, table, str(tmp_path / "elsewhere"))
    spark.sql(f"DROP TABLE {table}")
    assert len(files()) > len(before)


def test_use_namespace_resolves_and_restores(spark, tmp_path):
    table = f"decl2_{os.getpid()}"
    create_event_table(spark, f"raw.{table}", str(tmp_path / "t2"))
    before = spark.catalog.currentDatabase()
    with use_namespace(spark, "raw"):
        assert spark.table(table).count() == 0
    assert spark.catalog.currentDatabase() == before
    with pytest.raises(AnalysisException):
        with use_namespace(spark, f"missing_{os.getpid()}"):
            pass
    assert spark.catalog.currentDatabase() == before


def test_fallbacks_apply_only_when_the_column_is_absent(spark):
    # Made-up messages for the test.
    df = spark.createDataFrame([('{"event_id":"a","timestamp":null}',)], "value string")
    events = flatten_envelope(parse_event_json(df))
    dated = derive_event_date(events, today="2030-01-02")
    assert dated.first()["date"] is None
    no_time = events.drop("timestamp")
    assert derive_event_date(no_time, today="2030-01-02").first()["date"] == dt.date(2030, 1, 2)
    assert default_event_date(no_time).first()["date"] is not None
    assert default_topic(events).first()["topic"] == "unknown"
    tagged = events.withColumn("topic", events["event_id"])
    assert default_topic(tagged).first()["topic"] == "a"
