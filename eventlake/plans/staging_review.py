"""Previews of staging runs: what a run would change in silver before anything is replaced."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.operators.staging import covered_days, extract_previous_day, stage_events
from eventlake.plans.raw_quality import load_raw
from eventlake.plans.silver_metrics import load_silver
from eventlake.schema import SILVER_COLUMNS

_VALUE_COLUMNS = [c for c in SILVER_COLUMNS if c not in ("event_id", "date")]


def staging_impact(silver: DataFrame, staged: DataFrame, days: list[dt.date]) -> DataFrame:
    """Per covered date: silver rows now, rows after staging, and ids added, removed, changed or unchanged.

    Both sides hold one row per (date, event_id), so the full outer join on
    that key pairs at most one row with one row; no key can fan out.
    """
    day_filter = F.col("date").isin(*days)
    now = silver.where(day_filter).select("date", "event_id", F.struct(*_VALUE_COLUMNS).alias("old"))
    new = staged.where(day_filter).select("date", "event_id", F.struct(*_VALUE_COLUMNS).alias("new"))
    pairs = now.join(new, ["date", "event_id"], "full_outer")
    changed = F.col("old").isNotNull() & F.col("new").isNotNull() & ~F.col("old").eqNullSafe(F.col("new"))
    same = F.col("old").isNotNull() & F.col("new").isNotNull() & F.col("old").eqNullSafe(F.col("new"))
    return pairs.groupBy("date").agg(
        F.count("old").alias("silver_rows"),
        F.count("new").alias("staged_rows"),
        F.count(F.when(F.col("old").isNull(), 1)).alias("added"),
        F.count(F.when(F.col("new").isNull(), 1)).alias("removed"),
        F.count(F.when(changed, 1)).alias("changed"),
        F.count(F.when(same, 1)).alias("unchanged"),
    )


def restage_impact_report(
    spark: SparkSession, tables_dir: str, run_date: dt.date | str = "2025-03-08", lookback_days: int = 3
) -> DataFrame:
    """What restaging ``run_date`` with ``lookback_days`` would do to silver, per covered day, without writing."""
    days = covered_days(run_date, lookback_days)
    staged, _ = stage_events(extract_previous_day(load_raw(spark, tables_dir), run_date, lookback_days))
    return staging_impact(load_silver(spark, tables_dir), staged, days)
