"""Personal offers: items that each user is likely to order next, learned from what all users did.

An item's score for a user adds up two chances.  One comes from what the user did
with the item: for every event type it is measured how often users who did this
with an item also ordered it.  The other is the share of users who order the item,
raised where its category is one that the user often looks at.

Only items that can make a user's list are scored: those the user touched, and the
most ordered ones overall and in the user's categories, as far down as the user's own
orders make necessary.  The work grows with events and users, not with their product.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlake.plans.silver_metrics import load_silver
from eventlake.runtime import broadcast_if_small, cut_lineage
from eventlake.schema import EVENT_TYPES

ORDER = "item_ordered"
# How much more an item counts if all of a user's events are in its category.
CATEGORY_WEIGHT = 3.0
# Items with equally many orders are ranked in so many parts.
_PARTS = 1000


def _ranked(items: DataFrame, *keys: str) -> DataFrame:
    """Items with their ``place`` (from 1) by falling orders, overall or per key; no task ranks more than a part of equally popular ones."""
    items = items.withColumn("part", F.pmod(F.xxhash64("item_id"), F.lit(_PARTS)))
    parts = items.groupBy(*keys, "orders", "part").agg(F.count("*").alias("n"))
    order = Window.partitionBy(*keys).orderBy(F.desc("orders"), "part")
    parts = parts.withColumn("before", F.sum("n").over(order) - F.col("n")).drop("n")
    within = F.row_number().over(Window.partitionBy(*keys, "orders", "part").orderBy("item_id"))
    return items.join(parts, [*keys, "orders", "part"]).withColumn("place", F.col("before") + within).select("item_id", *keys, "place")


def recommend_items(silver: DataFrame, as_of: dt.date | str, items_per_user: int = 10) -> DataFrame:
    """Up to ``items_per_user`` items per user of the events dated before ``as_of``, none of which the user has ordered in them."""
    spark = silver.sparkSession
    events = silver.where(F.col("date") < F.lit(str(as_of)).cast("date"))
    did = [F.max(F.col("event_type") == kind).alias(kind) for kind in EVENT_TYPES]
    touched = cut_lineage(spark, events.groupBy("user_id", "item_id").agg(*did, F.count("*").alias("events"), F.min("category").alias("category")), "touched")

    others = [kind for kind in EVENT_TYPES if kind != ORDER]
    totals = touched.agg(*[F.avg(F.when(F.col(kind), F.col(ORDER).cast("int"))).alias(kind) for kind in others], F.countDistinct("user_id").alias("users")).first()
    misses = [F.when(F.col(kind), F.lit(1 - (totals[kind] or 0.0))).otherwise(1.0) for kind in others]
    interest = 1 - reduce(lambda a, b: a * b, misses)

    items = touched.groupBy("item_id").agg(F.count_if(ORDER).alias("orders"), F.min("category").alias("category"))
    items = cut_lineage(spark, items, "items")
    mine = touched.select("user_id", "item_id", ORDER, "events", interest.alias("interest")).join(items, "item_id")
    in_category = mine.groupBy("user_id", "category").agg(F.count_if(ORDER).alias("ordered"), F.sum("events").alias("events"))
    users = in_category.groupBy("user_id").agg(F.sum("ordered").alias("ordered"), F.sum("events").alias("all_events"))

    # Of the first n + 10 items, a user who ordered n has at least ten left.
    places = F.explode(F.sequence(F.lit(1).cast("long"), F.col("ordered") + items_per_user)).alias("place")
    popular = users.select("user_id", places).join(_ranked(items), "place")
    popular_there = in_category.select("user_id", "category", places).join(_ranked(items, "category"), ["category", "place"])
    candidates = reduce(DataFrame.union, [found.select("user_id", "item_id") for found in (popular, popular_there, mine)]).distinct()

    scored = candidates.join(mine.select("user_id", "item_id", ORDER, "interest"), ["user_id", "item_id"], "left").where(~F.coalesce(ORDER, F.lit(False)))
    share = in_category.join(users, "user_id").select("user_id", "category", (F.col("events") / F.col("all_events")).alias("share"))
    scored = scored.join(broadcast_if_small(items), "item_id").join(share, ["user_id", "category"], "left")
    popularity = F.col("orders") / max(totals["users"], 1) * (1 + CATEGORY_WEIGHT * F.coalesce("share", F.lit(0.0)))
    scored = scored.select("user_id", "item_id", (F.coalesce("interest", F.lit(0.0)) + popularity).alias("score"))
    best = Window.partitionBy("user_id").orderBy(F.desc("score"), "item_id")
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= items_per_user).select("user_id", "rank", "item_id", "score")


def recommend_items_to_users(spark: SparkSession, tables_dir: str, as_of: str = "2025-03-08") -> DataFrame:
    """Ten items for every user that they have not ordered yet, from the events before a date."""
    return recommend_items(load_silver(spark, tables_dir), as_of)
