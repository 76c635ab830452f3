"""Warehouse metrics over the staged (silver) event table.

The jobs are grouped aggregates with partial (map-side) aggregation, so a hot
key such as a flash-sale item or a crawler user is reduced inside each input
partition before the shuffle; the few windows run over already aggregated
rows (per category, per item) or over one row per user and active day.
Distinct counts are two-level aggregates keyed by (group, value).  Money is
summed as exact decimals.

Each job takes the Spark session and the folder holding the tables; the SQL
constants beside them state the same results for DuckDB over the same tables
and are used by the tests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlake.functions.money import line_revenue, money_sum, money_sum_or_zero
from eventlake.functions.timestamps import iso_week_monday, utc_date, utc_floor
from eventlake.runtime import broadcast_if_small, cut_lineage, read_table
from eventlake.schema import CATEGORIES


def load_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staged event table."""
    return read_table(spark, tables_dir, "silver_events")


def normalised_category(col: str = "category") -> Column:
    """Category with surrounding white space removed and lower-cased."""
    return F.lower(F.regexp_replace(F.col(col), r"^\s+|\s+$", ""))


def _is(event_type: str) -> Column:
    return F.col("event_type") == F.lit(event_type)


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, 1))


DAILY_EVENT_COUNTS_SQL = """
SELECT date, event_type, count(*)::BIGINT AS events, count(DISTINCT user_id)::BIGINT AS users
FROM silver_events GROUP BY date, event_type
"""


def daily_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events and distinct users per day and event type, the base metric of the warehouse."""
    silver = load_silver(spark, tables_dir)
    return silver.groupBy("date", "event_type").agg(
        F.count(F.lit(1)).alias("events"), F.countDistinct("user_id").alias("users")
    )


DAILY_ORDER_REVENUE_SQL = """
SELECT date, count(*)::BIGINT AS orders, sum(quantity)::BIGINT AS units,
       sum(price * quantity)::DECIMAL(22,2) AS revenue, count(DISTINCT user_id)::BIGINT AS buyers
FROM silver_events WHERE event_type = 'item_ordered' GROUP BY date
"""


def daily_order_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, units, revenue and buyers per day from staged order events."""
    orders = load_silver(spark, tables_dir).filter(_is("item_ordered"))
    return orders.groupBy("date").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("quantity").cast("bigint").alias("units"),
        money_sum(line_revenue("price", "quantity")).alias("revenue"),
        F.countDistinct("user_id").alias("buyers"),
    )


CATEGORY_REVENUE_SHARE_SQL = """
WITH c AS (
  SELECT lower(regexp_replace(category, '^\\s+|\\s+$', '', 'g')) AS category, count(*)::BIGINT AS orders,
         sum(price * quantity)::DECIMAL(22,2) AS revenue
  FROM silver_events WHERE event_type = 'item_ordered' GROUP BY 1)
SELECT category, orders, revenue, revenue::DOUBLE / sum(revenue::DOUBLE) OVER () AS share FROM c
"""


def category_revenue_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order revenue per product category and its share of all order revenue.

    The total is a one-row aggregate of the per-category rows, broadcast to
    them (its size is one row whatever the data).
    """
    orders = load_silver(spark, tables_dir).filter(_is("item_ordered"))
    per_category = orders.groupBy(normalised_category().alias("category")).agg(
        F.count(F.lit(1)).alias("orders"), money_sum(line_revenue("price", "quantity")).alias("revenue")
    )
    total = per_category.agg(F.sum(F.col("revenue").cast("double")).alias("_total")).withColumn("_one", F.lit(1))
    shares = per_category.withColumn("_one", F.lit(1)).join(F.broadcast(total), "_one")
    return shares.select("category", "orders", "revenue", F.try_divide(F.col("revenue").cast("double"), F.col("_total")).alias("share"))


ITEM_RATING_SUMMARY_SQL = """
SELECT item_id, count(*)::BIGINT AS ratings, avg(rating)::DOUBLE AS avg_rating,
  count(*) FILTER (WHERE rating = 1)::BIGINT AS stars_1, count(*) FILTER (WHERE rating = 2)::BIGINT AS stars_2,
  count(*) FILTER (WHERE rating = 3)::BIGINT AS stars_3, count(*) FILTER (WHERE rating = 4)::BIGINT AS stars_4,
  count(*) FILTER (WHERE rating = 5)::BIGINT AS stars_5
FROM silver_events WHERE event_type = 'item_rated' GROUP BY item_id
"""


def item_rating_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per item: number of ratings, average rating and the count of each star value."""
    ratings = load_silver(spark, tables_dir).filter(_is("item_rated"))
    return ratings.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("ratings"),
        F.avg("rating").cast("double").alias("avg_rating"),
        *[_count_if(F.col("rating") == k).alias(f"stars_{k}") for k in range(1, 6)],
    )


ITEM_REPORT_SUMMARY_SQL = """
SELECT item_id, reason, count(*)::BIGINT AS reports, count(DISTINCT user_id)::BIGINT AS reporters,
       min(event_ts) AS first_report, max(event_ts) AS last_report
FROM silver_events WHERE event_type = 'item_reported' GROUP BY item_id, reason
"""


def item_report_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per item and report reason: reports, distinct reporters and first and last report time."""
    reports = load_silver(spark, tables_dir).filter(_is("item_reported"))
    return reports.groupBy("item_id", "reason").agg(
        F.count(F.lit(1)).alias("reports"),
        F.countDistinct("user_id").alias("reporters"),
        F.min("event_ts").alias("first_report"),
        F.max("event_ts").alias("last_report"),
    )


TOP_ITEMS_BY_UNITS_SQL = """
WITH u AS (
  SELECT lower(regexp_replace(category, '^\\s+|\\s+$', '', 'g')) AS category, item_id,
         sum(quantity)::BIGINT AS units, sum(price * quantity)::DECIMAL(22,2) AS revenue
  FROM silver_events WHERE event_type = 'item_ordered' GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY category ORDER BY units DESC, item_id) AS rank FROM u)
SELECT category, rank::INTEGER AS rank, item_id, units, revenue FROM r WHERE rank <= 10
"""


def top_items_by_units(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """The best-selling items by units ordered within each product category (top 10 by default).

    The rank filter lets Spark insert a partial per-partition top-k before the
    window's shuffle, so a category's items are never gathered whole.
    """
    orders = load_silver(spark, tables_dir).filter(_is("item_ordered"))
    per_item = orders.groupBy(normalised_category().alias("category"), "item_id").agg(
        F.sum("quantity").cast("bigint").alias("units"), money_sum(line_revenue("price", "quantity")).alias("revenue")
    )
    w = Window.partitionBy("category").orderBy(F.col("units").desc(), F.col("item_id").asc())
    ranked = per_item.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top)
    return ranked.select("category", F.col("rank").cast("int"), "item_id", "units", "revenue")


USER_ACTIVITY_SUMMARY_SQL = """
SELECT user_id, count(*)::BIGINT AS events, min(event_ts) AS first_ts, max(event_ts) AS last_ts,
  count(DISTINCT item_id)::BIGINT AS items,
  count(*) FILTER (WHERE event_type = 'item_ordered')::BIGINT AS orders,
  coalesce(sum(quantity) FILTER (WHERE event_type = 'item_ordered'), 0)::BIGINT AS units,
  coalesce(sum(price * quantity) FILTER (WHERE event_type = 'item_ordered'), 0)::DECIMAL(22,2) AS spend
FROM silver_events GROUP BY user_id
"""


def user_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user: events, active span, distinct items, orders, units and spend over the staged history."""
    silver = load_silver(spark, tables_dir)
    ordered = _is("item_ordered")
    return silver.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.min("event_ts").alias("first_ts"),
        F.max("event_ts").alias("last_ts"),
        F.countDistinct("item_id").alias("items"),
        _count_if(ordered).alias("orders"),
        F.coalesce(F.sum(F.when(ordered, F.col("quantity"))), F.lit(0)).cast("bigint").alias("units"),
        money_sum_or_zero(F.when(ordered, line_revenue("price", "quantity"))).alias("spend"),
    )


HOURLY_TOPIC_TRAFFIC_SQL = """
SELECT event_type, time_bucket(INTERVAL 1 HOUR, event_ts::TIMESTAMP)::TIMESTAMP AS hour,
       count(*)::BIGINT AS events, count(DISTINCT user_id)::BIGINT AS users
FROM silver_events GROUP BY 1, 2
"""


def hourly_topic_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged events and distinct users per event type and UTC hour of event time."""
    silver = load_silver(spark, tables_dir)
    return silver.groupBy("event_type", utc_floor("event_ts", 3600).alias("hour")).agg(
        F.count(F.lit(1)).alias("events"), F.countDistinct("user_id").alias("users")
    )


PRICE_STATS_BY_CATEGORY_SQL = """
SELECT lower(regexp_replace(category, '^\\s+|\\s+$', '', 'g')) AS category, count(*)::BIGINT AS events,
       min(price) AS min_price, max(price) AS max_price, avg(price)::DOUBLE AS avg_price,
       stddev_samp(price::DOUBLE) AS stddev_price
FROM silver_events GROUP BY 1
"""


def price_stats_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price count, exact minimum and maximum, mean and sample standard deviation per category."""
    silver = load_silver(spark, tables_dir)
    return silver.groupBy(normalised_category().alias("category")).agg(
        F.count(F.lit(1)).alias("events"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.avg("price").cast("double").alias("avg_price"),
        F.stddev_samp(F.col("price").cast("double")).alias("stddev_price"),
    )


REPEAT_BUYERS_SQL = """
SELECT user_id, count(DISTINCT date)::BIGINT AS order_days, count(*)::BIGINT AS orders,
       sum(price * quantity)::DECIMAL(22,2) AS spend
FROM silver_events WHERE event_type = 'item_ordered' GROUP BY user_id HAVING count(DISTINCT date) >= 2
"""


def repeat_buyers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users who ordered on at least two different days, with order days, orders and spend."""
    orders = load_silver(spark, tables_dir).filter(_is("item_ordered"))
    per_user = orders.groupBy("user_id").agg(
        F.countDistinct("date").alias("order_days"),
        F.count(F.lit(1)).alias("orders"),
        money_sum(line_revenue("price", "quantity")).alias("spend"),
    )
    return per_user.filter(F.col("order_days") >= 2)


RATING_TREND_WEEKLY_SQL = """
SELECT lower(regexp_replace(category, '^\\s+|\\s+$', '', 'g')) AS category,
       date_trunc('week', (event_ts AT TIME ZONE 'UTC')::DATE)::DATE AS week,
       count(*)::BIGINT AS ratings, avg(rating)::DOUBLE AS avg_rating
FROM silver_events WHERE event_type = 'item_rated' GROUP BY 1, 2
"""


def rating_trend_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly number of ratings and average rating per category (weeks start on the ISO Monday, UTC)."""
    ratings = load_silver(spark, tables_dir).filter(_is("item_rated"))
    return ratings.groupBy(
        normalised_category().alias("category"), iso_week_monday(utc_date("event_ts")).alias("week")
    ).agg(F.count(F.lit(1)).alias("ratings"), F.avg("rating").cast("double").alias("avg_rating"))


REPORT_RATE_BY_CATEGORY_SQL = """
SELECT lower(regexp_replace(category, '^\\s+|\\s+$', '', 'g')) AS category,
  count(*) FILTER (WHERE event_type = 'item_viewed')::BIGINT AS views,
  count(*) FILTER (WHERE event_type = 'item_reported')::BIGINT AS reports,
  CASE WHEN count(*) FILTER (WHERE event_type = 'item_viewed') = 0 THEN NULL
       ELSE (count(*) FILTER (WHERE event_type = 'item_reported'))::DOUBLE
            / count(*) FILTER (WHERE event_type = 'item_viewed') END AS report_rate
FROM silver_events WHERE event_type IN ('item_viewed', 'item_reported') GROUP BY 1
"""


def report_rate_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports relative to views per category; the rate is null when a category has no views."""
    silver = load_silver(spark, tables_dir).filter(F.col("event_type").isin("item_viewed", "item_reported"))
    per_category = silver.groupBy(normalised_category().alias("category")).agg(
        _count_if(_is("item_viewed")).alias("views"), _count_if(_is("item_reported")).alias("reports")
    )
    rate = F.when(F.col("views") > 0, F.col("reports").cast("double") / F.col("views"))
    return per_category.withColumn("report_rate", rate)


HOT_ITEM_SHARE_DAILY_SQL = """
WITH c AS (SELECT date, item_id, count(*) AS n FROM silver_events GROUP BY 1, 2),
r AS (SELECT date, item_id, n, sum(n) OVER (PARTITION BY date) AS events,
             row_number() OVER (PARTITION BY date ORDER BY n DESC, item_id) AS rk FROM c)
SELECT date, events::BIGINT AS events, item_id AS top_item_id, n::BIGINT AS top_item_events,
       n::DOUBLE / events AS top_share FROM r WHERE rk = 1
"""


def hot_item_share_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, the most active item (smallest id on a tie) and its share of all events."""
    per_item = load_silver(spark, tables_dir).groupBy("date", "item_id").agg(F.count(F.lit(1)).alias("n"))
    per_day = per_item.groupBy("date").agg(
        F.sum("n").cast("bigint").alias("events"),
        F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("item_id"))).alias("top"),
    )
    return per_day.select(
        "date",
        "events",
        F.col("top.item_id").alias("top_item_id"),
        (-F.col("top.neg_n")).cast("bigint").alias("top_item_events"),
        ((-F.col("top.neg_n")) / F.col("events")).cast("double").alias("top_share"),
    )


NEW_VS_RETURNING_USERS_DAILY_SQL = """
WITH p AS (SELECT DISTINCT date, user_id FROM silver_events),
f AS (SELECT user_id, min(date) AS first_date FROM p GROUP BY user_id)
SELECT p.date, count(*)::BIGINT AS active, count(*) FILTER (WHERE p.date = f.first_date)::BIGINT AS new_users,
       count(*) FILTER (WHERE p.date <> f.first_date)::BIGINT AS returning
FROM p JOIN f USING (user_id) GROUP BY p.date
"""


def new_vs_returning_users_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, active users split into first-time users and users seen on an earlier day.

    The first date comes from a window over each user's distinct active days,
    which are at most one row per day, however active the user is.
    """
    pairs = load_silver(spark, tables_dir).select("date", "user_id").distinct()
    first = F.min("date").over(Window.partitionBy("user_id"))
    flagged = pairs.withColumn("is_new", F.col("date") == first)
    per_day = flagged.groupBy("date").agg(F.count(F.lit(1)).alias("active"), _count_if(F.col("is_new")).alias("new_users"))
    return per_day.withColumn("returning", F.col("active") - F.col("new_users"))


CATEGORY_SPELLING_REPORT_SQL = """
SELECT category, lower(regexp_replace(category, '^\\s+|\\s+$', '', 'g')) AS normalised,
       lower(regexp_replace(category, '^\\s+|\\s+$', '', 'g'))
         IN ('electronics', 'clothing', 'books', 'toys', 'food', 'sports') AS listed,
       count(*)::BIGINT AS events
FROM silver_events GROUP BY category
"""


def category_spelling_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each category spelling as sent, its normalised form, whether that form is a listed category, and its events.

    Staging keeps categories as sent; this shows which spellings the
    normalised reports merge and which values are not categories at all.
    """
    silver = load_silver(spark, tables_dir)
    per_spelling = silver.groupBy("category").agg(F.count(F.lit(1)).alias("events"))
    normalised = normalised_category()
    return per_spelling.select(
        "category", normalised.alias("normalised"), normalised.isin(*CATEGORIES).alias("listed"), "events"
    )


BUYER_RFM_SCORES_SQL = """
WITH buyers AS (
  SELECT user_id, date_diff('day', max(date), (SELECT max(date) FROM silver_events))::INT AS recency_days,
         count(*)::BIGINT AS orders, coalesce(sum(price * quantity), 0)::DECIMAL(22,2) AS spend
  FROM silver_events WHERE event_type = 'item_ordered' GROUP BY user_id
)
SELECT *, (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER ())::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER ())::INT AS monetary_score
FROM buyers
"""

# Values are ranked within steps of this size, so that no task sees all distinct values.
RANK_STEP = 1000


def _fifths(df: DataFrame, column: str, score: str, largest_first: bool = False) -> DataFrame:
    """Each value of a numeric column with its score: 1 plus the whole fifths of all rows that rank strictly below it."""
    value = -F.col(column) if largest_first else F.col(column)
    counts = df.groupBy(column, value.alias("_value"), F.floor(value / RANK_STEP).alias("_step")).agg(F.count(F.lit(1)).alias("_rows"))
    steps = counts.groupBy("_step").agg(F.sum("_rows").alias("_n"))
    below_step = F.sum("_n").over(Window.orderBy("_step")) - F.col("_n")
    steps = steps.select("_step", below_step.alias("_below"), F.sum("_n").over(Window.partitionBy()).alias("_all"))
    below = F.col("_below") + F.sum("_rows").over(Window.partitionBy("_step").orderBy("_value")) - F.col("_rows")
    return counts.join(steps, "_step").select(column, (1 + F.floor(5 * below / F.col("_all"))).cast("int").alias(score))


def buyer_rfm_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every buyer scored from 1 to 5 on how recently, how often and for how much they ordered, to segment customers."""
    silver = load_silver(spark, tables_dir)
    latest = silver.agg(F.max("date")).scalar()
    buyers = (
        silver.filter(_is("item_ordered"))
        .groupBy("user_id")
        .agg(F.max("date").alias("last"), F.count(F.lit(1)).alias("orders"), money_sum_or_zero(line_revenue("price", "quantity")).alias("spend"))
        .select("user_id", F.date_diff(latest, "last").alias("recency_days"), "orders", "spend")
    )
    buyers = cut_lineage(spark, buyers, "buyers")
    scored = buyers
    for column, score in (("recency_days", "recency_score"), ("orders", "frequency_score"), ("spend", "monetary_score")):
        # Most buyers may share one value, such as a single order: a small table of scores goes to them instead.
        scores = _fifths(buyers, column, score, largest_first=column == "recency_days")
        scored = scored.join(broadcast_if_small(scores), column)
    return scored.select("user_id", "recency_days", "orders", "spend", "recency_score", "frequency_score", "monetary_score")


ITEMS_BOUGHT_TOGETHER_SQL = """
WITH baskets AS (SELECT DISTINCT user_id, date, item_id FROM silver_events WHERE event_type = 'item_ordered'),
held AS (SELECT item_id, count(*) AS held FROM baskets GROUP BY item_id),
pairs AS (
  SELECT a.item_id, b.item_id AS partner_id, count(*)::BIGINT AS baskets
  FROM baskets a JOIN baskets b ON a.user_id = b.user_id AND a.date = b.date AND a.item_id <> b.item_id GROUP BY ALL
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY baskets DESC, partner_id))::INT AS rank,
       partner_id, baskets, baskets / held AS share
FROM pairs JOIN held USING (item_id) QUALIFY rank <= 10
"""


# Items of one user and day that a task pairs with the others of that day.
BASKET_PART_ITEMS = 500


def items_bought_together(spark: SparkSession, tables_dir: str, partners: int = 10, part_items: int = BASKET_PART_ITEMS) -> DataFrame:
    """Per item, the items most often ordered by the same user on the same day, for cross-selling.

    Each pair is counted in one direction and then turned round, which halves the joined rows.
    A day on which a user ordered very many items is split into parts of about
    ``part_items``, which different tasks pair with all items of that day.
    """
    orders = load_silver(spark, tables_dir).filter(_is("item_ordered"))
    baskets = orders.select("user_id", "date", "item_id").distinct()
    sizes = baskets.groupBy("user_id", "date").agg(F.ceil(F.count(F.lit(1)) / part_items).alias("parts"))
    large = cut_lineage(spark, sizes.filter(F.col("parts") > 1), "large-baskets")
    split = baskets.join(broadcast_if_small(large), ["user_id", "date"], "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    others = split.select("user_id", "date", F.col("item_id").alias("partner_id"), F.pmod(F.xxhash64("item_id"), "parts").alias("part"))
    seekers = split.select("user_id", "date", "item_id", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"))
    pairs = seekers.join(others, ["user_id", "date", "part"]).filter(F.col("item_id") < F.col("partner_id"))
    counted = pairs.groupBy("item_id", "partner_id").agg(F.count(F.lit(1)).alias("baskets"))
    sides = F.array(F.struct("item_id", "partner_id"), F.struct(F.col("partner_id").alias("item_id"), F.col("item_id").alias("partner_id")))
    both = counted.select(F.inline(sides), "baskets")
    best = Window.partitionBy("item_id").orderBy(F.desc("baskets"), "partner_id")
    ranked = both.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= partners)
    held = baskets.groupBy("item_id").agg(F.count(F.lit(1)).alias("held"))
    return ranked.join(held, "item_id").select("item_id", "rank", "partner_id", "baskets", (F.col("baskets") / F.col("held")).alias("share"))
