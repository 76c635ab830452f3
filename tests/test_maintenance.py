"""Compaction and erasure of event tables: the right rows stay, and batches that land later are seen."""

from __future__ import annotations

import datetime as dt

from conftest import data_dir
from pyspark.sql import functions as F

from eventlake.operators.maintenance import compact_table, erase_users
from eventlake.operators.versions import create_versioned_table, replace_partitions
from eventlake.plans.ingest_jobs import new_target
from eventlake.schema import RAW_COLUMNS, SILVER_SCHEMA
from eventlake.streaming.landing import TableWriter


def rows(df):
    return sorted(map(str, df.collect()))


def test_compaction_and_erasure(spark, tmp_path):
    target = new_target(spark, "upkeep")
    raw = spark.read.parquet(data_dir("odd") + "/raw_events.parquet").select(*RAW_COLUMNS)
    raw = raw.where("date IS NULL OR date > '2025-03-25'")
    for i, part in enumerate(raw.randomSplit([1.0, 1.0], seed=1)):
        TableWriter(spark, target.table, target.location, f"part-{i}").land_once(part)
    before = rows(spark.table(target.table))
    found = compact_table(spark, target.table, target.location).collect()
    assert all(row.files_after == 1 for row in found) and any(row.files_before > 1 for row in found)
    assert rows(spark.table(target.table)) == before == rows(raw)
    files = sorted(spark.table(target.table).inputFiles())
    compact_table(spark, target.table, target.location)
    assert sorted(spark.table(target.table).inputFiles()) == files

    # A user with a partition of their own, made up for this test, lands after the compaction.
    payload = F.struct(*[F.lit(-5 if field.name == "user_id" else None).cast(field.dataType).alias(field.name) for field in raw.schema["payload"].dataType.fields])
    alone = raw.limit(2).withColumns({"payload": payload, "topic": F.lit("item's"), "date": F.lit("2025-04-01").cast("date")})
    TableWriter(spark, target.table, target.location, "late").land_once(alone.union(raw.limit(1)))
    assert spark.table(target.table).count() == len(before) + 3
    silver = f"{target.table.replace('raw.', 'silver.')}"
    create_versioned_table(spark, silver, SILVER_SCHEMA, ("date",), f"{tmp_path}/silver")
    replace_partitions(spark, silver, spark.read.parquet(data_dir("odd") + "/silver_events.parquet"))
    users = [-5, spark.table(silver).first()["user_id"], raw.where("payload.user_id IS NOT NULL").first()["payload"]["user_id"]]
    kept = [rows(spark.table(table).where(f"coalesce({column} NOT IN ({', '.join(map(str, users))}), true)")) for table, column in ((target.table, "payload.user_id"), (silver, "user_id"))]
    report = erase_users(spark, target.table, target.location, silver, users).collect()
    assert [rows(spark.table(table)) for table in (target.table, silver)] == kept
    assert sum(row.kept for row in report) == len(kept[0]) + len(kept[1])
    assert [(row.erased, row.kept) for row in report if row.date == dt.date(2025, 4, 1)] == [(2, 0)]
    assert all(row.erased == 0 for row in erase_users(spark, target.table, target.location, silver, users).collect())
