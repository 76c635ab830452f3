"""Each query with reference SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import pytest
from compare import duck, duck_rows, spark_rows
from conftest import data_dir

from eventlake.plans import behaviour, marts, raw_quality, silver_metrics, source_health

CASES = [
    (silver_metrics.daily_event_counts, silver_metrics.DAILY_EVENT_COUNTS_SQL),
    (silver_metrics.daily_order_revenue, silver_metrics.DAILY_ORDER_REVENUE_SQL),
    (silver_metrics.category_revenue_share, silver_metrics.CATEGORY_REVENUE_SHARE_SQL),
    (silver_metrics.item_rating_summary, silver_metrics.ITEM_RATING_SUMMARY_SQL),
    (silver_metrics.item_report_summary, silver_metrics.ITEM_REPORT_SUMMARY_SQL),
    (silver_metrics.top_items_by_units, silver_metrics.TOP_ITEMS_BY_UNITS_SQL),
    (silver_metrics.user_activity_summary, silver_metrics.USER_ACTIVITY_SUMMARY_SQL),
    (silver_metrics.hourly_topic_traffic, silver_metrics.HOURLY_TOPIC_TRAFFIC_SQL),
    (silver_metrics.price_stats_by_category, silver_metrics.PRICE_STATS_BY_CATEGORY_SQL),
    (silver_metrics.repeat_buyers, silver_metrics.REPEAT_BUYERS_SQL),
    (silver_metrics.rating_trend_weekly, silver_metrics.RATING_TREND_WEEKLY_SQL),
    (silver_metrics.report_rate_by_category, silver_metrics.REPORT_RATE_BY_CATEGORY_SQL),
    (silver_metrics.hot_item_share_daily, silver_metrics.HOT_ITEM_SHARE_DAILY_SQL),
    (silver_metrics.new_vs_returning_users_daily, silver_metrics.NEW_VS_RETURNING_USERS_DAILY_SQL),
    (behaviour.conversion_funnel_daily, behaviour.CONVERSION_FUNNEL_DAILY_SQL),
    (behaviour.item_view_to_order_conversion, behaviour.ITEM_VIEW_TO_ORDER_CONVERSION_SQL),
    (behaviour.cart_abandonment, behaviour.CART_ABANDONMENT_SQL),
    (behaviour.user_sessions, behaviour.USER_SESSIONS_SQL),
    (marts.item_daily_mart, marts.ITEM_DAILY_MART_SQL),
    (marts.user_daily_mart, marts.USER_DAILY_MART_SQL),
    (source_health.subscribe_item_topics, source_health.SUBSCRIBE_ITEM_TOPICS_SQL),
    (source_health.messages_per_topic, source_health.MESSAGES_PER_TOPIC_SQL),
    (source_health.partition_offset_summary, source_health.PARTITION_OFFSET_SUMMARY_SQL),
    (raw_quality.daily_topic_revenue, raw_quality.DAILY_TOPIC_REVENUE_SQL),
    (silver_metrics.category_spelling_report, silver_metrics.CATEGORY_SPELLING_REPORT_SQL),
    (behaviour.weekly_retention_cohorts, behaviour.WEEKLY_RETENTION_COHORTS_SQL),
    (silver_metrics.buyer_rfm_scores, silver_metrics.BUYER_RFM_SCORES_SQL),
    (silver_metrics.items_bought_together, silver_metrics.ITEMS_BOUGHT_TOGETHER_SQL),
    (source_health.ingest_offsets_lag, source_health.INGEST_OFFSETS_LAG_SQL),
    (behaviour.time_to_first_order, behaviour.TIME_TO_FIRST_ORDER_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_sql(spark, folder, job, sql):
    tables = data_dir(folder)
    result = job(spark, tables)
    expected = duck_rows(duck(tables), sql, result.columns)
    assert spark_rows(result) == expected
