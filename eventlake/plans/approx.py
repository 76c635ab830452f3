"""Approximate metrics for the full history.

Distinct counts use theta sketches, whose state per group has a fixed bound and
is merged map-side, so the cost does not grow with the number of distinct users.
Quantiles use the
Greenwald-Khanna summary of ``percentile_approx``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.plans.silver_metrics import load_silver, normalised_category

# A theta sketch keeps 2 ** 14 hashes: exact up to as many distinct values, within about 1 % beyond.
SKETCH_BITS = 14
# Accuracy of the quantile summaries: rank error at most 1/QUANTILE_ACCURACY of the group.
QUANTILE_ACCURACY = 10_000


def approx_distinct(df: DataFrame, keys: Sequence[str], value: str, alias: str, bits: int = SKETCH_BITS) -> DataFrame:
    """Distinct ``value`` per group, estimated in one pass by a sketch of bounded size."""
    sketch = F.theta_sketch_agg(value, bits)
    return df.groupBy(*keys).agg(F.theta_sketch_estimate(sketch).cast("bigint").alias(alias))


def approx_daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct users per day and event type."""
    silver = load_silver(spark, tables_dir)
    return approx_distinct(silver, ["date", "event_type"], "user_id", "users")


def approx_distinct_viewers_per_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct viewers per item over the staged history."""
    views = load_silver(spark, tables_dir).filter(F.col("event_type") == "item_viewed")
    return approx_distinct(views, ["item_id"], "user_id", "viewers")


def approx_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of price per category; each is a price that occurs."""
    silver = load_silver(spark, tables_dir)
    q = F.percentile_approx(F.col("price").cast("double"), [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    per_category = silver.groupBy(normalised_category().alias("category")).agg(q.alias("q"))
    return per_category.select(
        "category", *[F.col("q").getItem(i).alias(name) for i, name in enumerate(("p50", "p90", "p99"))]
    )


def heavy_hitters(df: DataFrame, group: str, item: str, min_share: float) -> DataFrame:
    """Items drawing at least ``min_share`` of their group's rows, with their row counts.

    The per-(group, item) pre-aggregate is bounded by groups x items, not by
    rows, so exact counts are cheap; they satisfy any error bound.
    """
    counts = df.groupBy(group, item).agg(F.count(F.lit(1)).alias("events"))
    totals = counts.groupBy(group).agg(F.sum("events").alias("_total"))
    joined = counts.join(totals, group)
    return joined.filter(F.col("events") >= F.lit(min_share) * F.col("_total")).select(group, item, "events")


def approx_heavy_hitter_items(spark: SparkSession, tables_dir: str, min_share: float = 0.01) -> DataFrame:
    """Per day, the items drawing at least one percent of all staged events, with their counts."""
    return heavy_hitters(load_silver(spark, tables_dir), "date", "item_id", min_share)
