"""Daily fact tables of the warehouse, written as tables partitioned by date.

Each mart is one grouped aggregate over the staged events (partial aggregation
absorbs hot items and users) followed by a partitioned write; the job returns
the table as read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.functions.money import line_revenue, money_sum_or_zero
from eventlake.operators.sinks import write_partitioned_table
from eventlake.plans.silver_metrics import load_silver
from eventlake.runtime import new_run_dir, run_tag

ACTION_COLUMNS = {
    "views": "item_viewed",
    "clicks": "item_clicked",
    "likes": "item_liked",
    "saves": "item_saved",
    "orders": "item_ordered",
    "ratings": "item_rated",
    "reports": "item_reported",
}


def item_daily_facts(silver: DataFrame) -> DataFrame:
    """Per (date, item): counts of each action, units, revenue and the sum of ratings; zeros, never nulls."""
    t = F.col("event_type")
    ordered = t == "item_ordered"
    return silver.groupBy("date", "item_id").agg(
        *[F.count(F.when(t == name, 1)).alias(col) for col, name in ACTION_COLUMNS.items()],
        F.coalesce(F.sum(F.when(ordered, F.col("quantity"))), F.lit(0)).cast("bigint").alias("units"),
        money_sum_or_zero(F.when(ordered, line_revenue("price", "quantity"))).alias("revenue"),
        F.coalesce(F.sum(F.when(t == "item_rated", F.col("rating"))), F.lit(0)).cast("bigint").alias("rating_sum"),
    )


def user_daily_facts(silver: DataFrame) -> DataFrame:
    """Per (date, user): events, distinct items, orders, units, spend and active span."""
    ordered = F.col("event_type") == "item_ordered"
    return silver.groupBy("date", "user_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.countDistinct("item_id").alias("items"),
        F.count(F.when(ordered, 1)).alias("orders"),
        F.coalesce(F.sum(F.when(ordered, F.col("quantity"))), F.lit(0)).cast("bigint").alias("units"),
        money_sum_or_zero(F.when(ordered, line_revenue("price", "quantity"))).alias("spend"),
        F.min("event_ts").alias("first_ts"),
        F.max("event_ts").alias("last_ts"),
    )


def _write_mart(spark: SparkSession, facts: DataFrame, name: str, columns: list[str]) -> DataFrame:
    location = new_run_dir(spark, name)
    table = f"mart.{name}_{run_tag(location)}"
    spark.sql("CREATE DATABASE IF NOT EXISTS mart")
    write_partitioned_table(facts, table, location, partition_by=("date",))
    return spark.table(table).select(*columns)


ITEM_DAILY_MART_SQL = """
SELECT date, item_id,
  count(*) FILTER (WHERE event_type = 'item_viewed')::BIGINT AS views,
  count(*) FILTER (WHERE event_type = 'item_clicked')::BIGINT AS clicks,
  count(*) FILTER (WHERE event_type = 'item_liked')::BIGINT AS likes,
  count(*) FILTER (WHERE event_type = 'item_saved')::BIGINT AS saves,
  count(*) FILTER (WHERE event_type = 'item_ordered')::BIGINT AS orders,
  count(*) FILTER (WHERE event_type = 'item_rated')::BIGINT AS ratings,
  count(*) FILTER (WHERE event_type = 'item_reported')::BIGINT AS reports,
  coalesce(sum(quantity) FILTER (WHERE event_type = 'item_ordered'), 0)::BIGINT AS units,
  coalesce(sum(price * quantity) FILTER (WHERE event_type = 'item_ordered'), 0)::DECIMAL(22,2) AS revenue,
  coalesce(sum(rating) FILTER (WHERE event_type = 'item_rated'), 0)::BIGINT AS rating_sum
FROM silver_events GROUP BY date, item_id
"""


def item_daily_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the daily item fact table, partitioned by date, and return it as read back."""
    columns = ["date", "item_id", *ACTION_COLUMNS, "units", "revenue", "rating_sum"]
    return _write_mart(spark, item_daily_facts(load_silver(spark, tables_dir)), "item_daily", columns)


USER_DAILY_MART_SQL = """
SELECT date, user_id, count(*)::BIGINT AS events, count(DISTINCT item_id)::BIGINT AS items,
  count(*) FILTER (WHERE event_type = 'item_ordered')::BIGINT AS orders,
  coalesce(sum(quantity) FILTER (WHERE event_type = 'item_ordered'), 0)::BIGINT AS units,
  coalesce(sum(price * quantity) FILTER (WHERE event_type = 'item_ordered'), 0)::DECIMAL(22,2) AS spend,
  min(event_ts) AS first_ts, max(event_ts) AS last_ts
FROM silver_events GROUP BY date, user_id
"""


def user_daily_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the daily user fact table, partitioned by date, and return it as read back."""
    columns = ["date", "user_id", "events", "items", "orders", "units", "spend", "first_ts", "last_ts"]
    return _write_mart(spark, user_daily_facts(load_silver(spark, tables_dir)), "user_daily", columns)
