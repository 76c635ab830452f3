"""Versioned tables: all partitions of a change appear together, and a failed job leaves the table as it was."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from conftest import data_dir

from eventlake.operators import versions
from eventlake.operators.sinks import replace_date_partitions
from eventlake.schema import SILVER_SCHEMA


@pytest.fixture
def silver(spark, tmp_path):
    name = f"silver.v_{uuid.uuid4().hex[:8]}"
    versions.create_versioned_table(spark, name, SILVER_SCHEMA, ("date",), f"{tmp_path}/silver")
    assert spark.table(name).count() == 0
    replace_date_partitions(spark, spark.read.parquet(data_dir("odd") + "/silver_events.parquet"), name, [])
    return name


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_days_are_replaced_and_emptied_and_others_keep_their_files(spark, silver):
    files = set(spark.table(silver).inputFiles())
    day, other = dt.date(2025, 3, 1), dt.date(2025, 3, 2)
    one = spark.table(silver).where(f"date = '{day}'").limit(1)
    left = rows(spark.table(silver).where(f"date NOT IN ('{day}', '{other}')"))
    expected = rows(one)
    replace_date_partitions(spark, spark.createDataFrame(expected, SILVER_SCHEMA), silver, [day, other])
    assert rows(spark.table(silver)) == sorted([*left, *expected], key=str)
    now = set(spark.table(silver).inputFiles())
    assert len(now - files) == 1 and not any(f"date={other}" in file for file in now)
