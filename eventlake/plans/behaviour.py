"""User behaviour over the staged events: funnels, conversion, cart abandonment, sessions.

These jobs relate one user's events to each other.  None of them pairs rows up
inside a group: each relation is reduced to per-(user, item) or per-(user,
day) aggregates, or to a running window, so a crawler user or a flash-sale
item never multiplies rows.  Windows that must follow one user through time
are split by UTC day and stitched together with small per-day summaries, so a
user holding a large share of all events is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlake.functions.timestamps import MICROS_PER_DAY, iso_week_monday, utc_date, utc_floor
from eventlake.plans.silver_metrics import load_silver

SESSION_GAP_SECONDS = 30 * 60
SAVE_WINDOW_SECONDS = 24 * 3600
# Width of the time buckets that split one user's event window across tasks.
SESSION_BUCKET_SECONDS = 3600


def _flag(event_type: str) -> Column:
    return F.max(F.when(F.col("event_type") == event_type, 1).otherwise(0))


CONVERSION_FUNNEL_DAILY_SQL = """
WITH u AS (
  SELECT date, user_id,
    max(CASE WHEN event_type = 'item_viewed' THEN 1 ELSE 0 END) AS v,
    max(CASE WHEN event_type = 'item_clicked' THEN 1 ELSE 0 END) AS c,
    max(CASE WHEN event_type = 'item_saved' THEN 1 ELSE 0 END) AS s,
    max(CASE WHEN event_type = 'item_ordered' THEN 1 ELSE 0 END) AS o
  FROM silver_events GROUP BY date, user_id),
vb AS (
  SELECT date, count(DISTINCT user_id) AS view_buyers FROM (
    SELECT date, user_id, item_id FROM silver_events
    GROUP BY date, user_id, item_id
    HAVING bool_or(event_type = 'item_viewed') AND bool_or(event_type = 'item_ordered')) GROUP BY date)
SELECT u.date, sum(v)::BIGINT AS viewers, sum(c)::BIGINT AS clickers, sum(s)::BIGINT AS savers,
       sum(o)::BIGINT AS buyers, coalesce(max(vb.view_buyers), 0)::BIGINT AS view_buyers
FROM u LEFT JOIN vb USING (date) GROUP BY u.date
"""


def conversion_funnel_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily funnel: distinct viewers, clickers, savers and buyers, and users who viewed and ordered the same item.

    One scan and a chain of partial aggregates: per (date, user, item) flags,
    then per (date, user), then per date.
    """
    silver = load_silver(spark, tables_dir)
    per_item = silver.groupBy("date", "user_id", "item_id").agg(
        _flag("item_viewed").alias("v"), _flag("item_clicked").alias("c"),
        _flag("item_saved").alias("s"), _flag("item_ordered").alias("o"),
    )
    per_user = per_item.groupBy("date", "user_id").agg(
        F.max("v").alias("v"), F.max("c").alias("c"), F.max("s").alias("s"), F.max("o").alias("o"),
        F.max(F.col("v") * F.col("o")).alias("vo"),
    )
    return per_user.groupBy("date").agg(
        F.sum("v").cast("bigint").alias("viewers"), F.sum("c").cast("bigint").alias("clickers"),
        F.sum("s").cast("bigint").alias("savers"), F.sum("o").cast("bigint").alias("buyers"),
        F.sum("vo").cast("bigint").alias("view_buyers"),
    )


ITEM_VIEW_TO_ORDER_CONVERSION_SQL = """
WITH iu AS (
  SELECT item_id, user_id,
    min(event_ts) FILTER (WHERE event_type = 'item_viewed') AS first_view,
    max(event_ts) FILTER (WHERE event_type = 'item_ordered') AS last_order
  FROM silver_events WHERE event_type IN ('item_viewed', 'item_ordered') GROUP BY item_id, user_id)
SELECT item_id, count(first_view)::BIGINT AS viewers, count(last_order)::BIGINT AS buyers,
  count(*) FILTER (WHERE last_order >= first_view)::BIGINT AS converted,
  (count(*) FILTER (WHERE last_order >= first_view))::DOUBLE / count(first_view) AS conversion_rate
FROM iu GROUP BY item_id HAVING count(first_view) > 0
"""


def item_view_to_order_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per item: distinct viewers, distinct buyers and the share of viewers who ordered at or after a view.

    A user converted when their last order of the item is at or after their
    first view of it, so one (item, user) summary row decides it.
    """
    silver = load_silver(spark, tables_dir).filter(F.col("event_type").isin("item_viewed", "item_ordered"))
    per_pair = silver.groupBy("item_id", "user_id").agg(
        F.min(F.when(F.col("event_type") == "item_viewed", F.col("event_ts"))).alias("first_view"),
        F.max(F.when(F.col("event_type") == "item_ordered", F.col("event_ts"))).alias("last_order"),
    )
    per_item = per_pair.groupBy("item_id").agg(
        F.count("first_view").alias("viewers"),
        F.count("last_order").alias("buyers"),
        F.count(F.when(F.col("last_order") >= F.col("first_view"), 1)).alias("converted"),
    )
    per_item = per_item.filter(F.col("viewers") > 0)
    return per_item.withColumn("conversion_rate", F.col("converted").cast("double") / F.col("viewers"))


CART_ABANDONMENT_SQL = """
SELECT s.date, count(*)::BIGINT AS saves,
  count(*) FILTER (WHERE NOT EXISTS (
    SELECT 1 FROM silver_events o WHERE o.event_type = 'item_ordered' AND o.user_id = s.user_id
      AND o.item_id = s.item_id AND o.event_ts >= s.event_ts
      AND o.event_ts <= s.event_ts + INTERVAL 24 HOUR))::BIGINT AS abandoned
FROM silver_events s WHERE s.event_type = 'item_saved' GROUP BY s.date
"""


def _time_bucket(ts: str, seconds: int) -> Column:
    """Number of the ``seconds``-wide UTC time bucket an instant falls in."""
    us = F.unix_micros(F.col(ts))
    width = F.lit(seconds * 1_000_000)
    return ((us - F.pmod(us, width)) / width).cast("bigint")


def _utc_day_number(ts: str) -> Column:
    return _time_bucket(ts, MICROS_PER_DAY // 1_000_000)


def cart_abandonment(spark: SparkSession, tables_dir: str, window_seconds: int = SAVE_WINDOW_SECONDS) -> DataFrame:
    """Per day: items saved to the cart, and saves not followed by an order of the same item within 24 hours.

    For each save, the first order of the same (user, item) at or after it is
    found with a running minimum over a time-ordered window, an as-of lookup
    with no pairing of saves and orders.  The window is keyed by (user, item,
    UTC day of the save); each order is also copied into the previous day's
    key, which is all a 24-hour look-ahead can reach, so hot pairs are split
    by day.
    """
    if window_seconds > SAVE_WINDOW_SECONDS:
        raise ValueError("the day-split look-ahead covers at most 24 hours")
    silver = load_silver(spark, tables_dir).filter(F.col("event_type").isin("item_saved", "item_ordered"))
    is_save = F.col("event_type") == "item_saved"
    day = _utc_day_number("event_ts")
    rows = silver.select(
        "user_id", "item_id", "event_ts",
        F.when(is_save, F.col("date")).alias("date"),
        F.explode(F.when(is_save, F.array(day)).otherwise(F.array(day, day - 1))).alias("bucket"),
        F.when(is_save, 1).otherwise(0).alias("is_save"),
    )
    # Newest first, orders before saves at one instant: the running minimum up to a
    # save is the earliest order at or after it.
    w = (
        Window.partitionBy("user_id", "item_id", "bucket")
        .orderBy(F.col("event_ts").desc(), F.col("is_save").asc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    next_order = F.min(F.when(F.col("is_save") == 0, F.col("event_ts"))).over(w)
    judged = rows.withColumn("next_order", next_order).filter(F.col("is_save") == 1)
    limit_us = F.unix_micros("event_ts") + F.lit(window_seconds * 1_000_000)
    abandoned = F.col("next_order").isNull() | (F.unix_micros("next_order") > limit_us)
    return judged.groupBy("date").agg(
        F.count(F.lit(1)).alias("saves"), F.count(F.when(abandoned, 1)).alias("abandoned")
    )


USER_SESSIONS_SQL = """
WITH e AS (
  SELECT user_id, event_ts, event_type,
         lag(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts) AS prev FROM silver_events),
s AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR event_ts - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
            OVER (PARTITION BY user_id ORDER BY event_ts ROWS UNBOUNDED PRECEDING) AS session_index FROM e)
SELECT user_id, session_index::INTEGER AS session_index, min(event_ts) AS session_start, max(event_ts) AS session_end,
       count(*)::BIGINT AS events, count(*) FILTER (WHERE event_type = 'item_ordered')::BIGINT AS orders
FROM s GROUP BY user_id, session_index
"""


def sessionize(events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS, bucket_seconds: int = SESSION_BUCKET_SECONDS) -> DataFrame:
    """Split each user's events (user_id, event_ts, event_type) into sessions broken by idle gaps.

    A session starts at a user's first event and at every event more than
    ``gap_seconds`` after the previous one.  The time-ordered window is keyed
    by (user, time bucket of ``bucket_seconds``): the previous event of a
    bucket's first row comes from a per-(user, bucket) summary.  Each bucket's
    rows are then reduced to session pieces, and a small window over a user's
    pieces numbers the sessions (a piece that does not begin with a session
    start continues the previous piece).  So even a user with a large share of
    all events is spread over many tasks, and the result does not depend on
    the bucket width.
    """
    ev = events.select("user_id", "event_ts", "event_type").withColumn("bucket", _time_bucket("event_ts", bucket_seconds))
    per_bucket = ev.groupBy("user_id", "bucket").agg(F.max("event_ts").alias("bucket_last"))
    by_user = Window.partitionBy("user_id").orderBy("bucket")
    per_bucket = per_bucket.withColumn("prev_bucket_last", F.lag("bucket_last").over(by_user)).drop("bucket_last")

    in_bucket = Window.partitionBy("user_id", "bucket").orderBy("event_ts")
    ev = ev.join(per_bucket, ["user_id", "bucket"])
    prev = F.coalesce(F.lag("event_ts").over(in_bucket), F.col("prev_bucket_last"))
    gap_us = F.unix_micros("event_ts") - F.unix_micros(prev)
    starts = F.when(prev.isNull() | (gap_us > gap_seconds * 1_000_000), 1).otherwise(0)
    ev = ev.withColumn("starts", starts)
    piece = F.sum("starts").over(in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow))

    pieces = ev.withColumn("piece", piece).groupBy("user_id", "bucket", "piece").agg(
        F.min("event_ts").alias("piece_start"),
        F.max("event_ts").alias("piece_end"),
        F.count(F.lit(1)).alias("piece_events"),
        F.count(F.when(F.col("event_type") == "item_ordered", 1)).alias("piece_orders"),
    )
    by_piece = Window.partitionBy("user_id").orderBy("bucket", "piece").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = pieces.withColumn("session_index", F.sum(F.when(F.col("piece") > 0, 1).otherwise(0)).over(by_piece).cast("int"))
    return numbered.groupBy("user_id", "session_index").agg(
        F.min("piece_start").alias("session_start"),
        F.max("piece_end").alias("session_end"),
        F.sum("piece_events").cast("bigint").alias("events"),
        F.sum("piece_orders").cast("bigint").alias("orders"),
    )


def user_sessions(spark: SparkSession, tables_dir: str, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Each user's staged events split into sessions broken by more than 30 minutes of inactivity."""
    return sessionize(load_silver(spark, tables_dir), gap_seconds)


WEEKLY_RETENTION_COHORTS_SQL = """
WITH w AS (
  SELECT DISTINCT user_id, date_trunc('week', (event_ts AT TIME ZONE 'UTC')::DATE)::DATE AS week FROM silver_events),
c AS (SELECT user_id, week, min(week) OVER (PARTITION BY user_id) AS cohort_week FROM w)
SELECT cohort_week, (date_diff('day', cohort_week, week) // 7)::INTEGER AS weeks_after,
       count(*)::BIGINT AS active_users,
       (count(*)::DOUBLE / max(count(*)) FILTER (WHERE week = cohort_week) OVER (PARTITION BY cohort_week)) AS retention
FROM c GROUP BY cohort_week, week
"""


def weekly_retention_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users grouped by the ISO week of their first event (UTC), and how many are active each later week.

    ``weeks_after`` counts from the cohort week (0 is the cohort itself);
    ``retention`` is the share of the cohort active that week.  Each user
    contributes one row per active week, so the window that finds the first
    week holds at most one row per week of history for any user.
    """
    weeks = load_silver(spark, tables_dir).select("user_id", iso_week_monday(utc_date("event_ts")).alias("week")).distinct()
    cohort = F.min("week").over(Window.partitionBy("user_id"))
    per_user = weeks.withColumn("cohort_week", cohort)
    counts = per_user.groupBy("cohort_week", "week").agg(F.count(F.lit(1)).alias("active_users"))
    size = F.max(F.when(F.col("week") == F.col("cohort_week"), F.col("active_users"))).over(Window.partitionBy("cohort_week"))
    return counts.select(
        "cohort_week",
        (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_after"),
        "active_users",
        (F.col("active_users") / size).cast("double").alias("retention"),
    )


TIME_TO_FIRST_ORDER_SQL = """
WITH f AS (
  SELECT user_id, min(event_ts) AS first_seen,
         min(event_ts) FILTER (WHERE event_type = 'item_ordered') AS first_order
  FROM silver_events GROUP BY user_id)
SELECT f.user_id, first_seen, first_order,
       ((epoch_us(first_order) - epoch_us(first_seen)) // 1000000)::BIGINT AS seconds_to_first_order,
       count(*) FILTER (WHERE first_order IS NULL OR s.event_ts < first_order)::BIGINT AS events_before
FROM f JOIN silver_events s USING (user_id) GROUP BY f.user_id, first_seen, first_order
"""


def time_to_first_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user: first event, first order, whole seconds between them and events before the first order.

    Users who never ordered have null first order and seconds, and all their
    events count as before.  Events are counted per user and hour first; single
    events matter only in the hour of the first order, so no task reads all
    events of a busy user.
    """
    silver = load_silver(spark, tables_dir).select("user_id", "event_ts", "event_type", utc_floor("event_ts", 3600).alias("hour"))
    hours = silver.groupBy("user_id", "hour").agg(
        F.min("event_ts").alias("first_seen"),
        F.min(F.when(F.col("event_type") == "item_ordered", F.col("event_ts"))).alias("first_order"),
        F.count(F.lit(1)).alias("events"),
    )
    hours = hours.withColumn("first_order", F.min("first_order").over(Window.partitionBy("user_id")))
    whole_hour_before = F.col("first_order").isNull() | (F.col("hour") < utc_floor("first_order", 3600))
    users = hours.groupBy("user_id", "first_order").agg(
        F.min("first_seen").alias("first_seen"), F.sum(F.when(whole_hour_before, F.col("events")).otherwise(0)).alias("earlier_hours")
    )
    ordered = users.where(F.col("first_order").isNotNull()).select("user_id", "first_order", utc_floor("first_order", 3600).alias("hour"))
    same_hour = silver.join(ordered, ["user_id", "hour"]).where(F.col("event_ts") < F.col("first_order"))
    same_hour = same_hour.groupBy("user_id").agg(F.count(F.lit(1)).alias("same_hour"))
    seconds = F.floor((F.unix_micros("first_order") - F.unix_micros("first_seen")) / F.lit(1_000_000)).cast("bigint")
    before = F.col("earlier_hours") + F.coalesce("same_hour", F.lit(0))
    return users.join(same_hour, "user_id", "left").select(
        "user_id", "first_seen", "first_order", seconds.alias("seconds_to_first_order"), before.alias("events_before")
    )
