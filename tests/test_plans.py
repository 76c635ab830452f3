"""Physical plans: no per-row Python evaluation, filters and prefixes reach the scan."""

from __future__ import annotations

import pytest
from conftest import data_dir

from eventlake.plans import approx, behaviour, raw_quality, silver_metrics, source_health

JOBS = [
    silver_metrics.daily_order_revenue,
    silver_metrics.top_items_by_units,
    behaviour.user_sessions,
    behaviour.cart_abandonment,
    approx.approx_daily_active_users,
    source_health.capture_corrupt_messages,
    source_health.late_arrival_report,
    raw_quality.validate_raw_events,
    raw_quality.dedup_raw_events,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_evaluation(spark, job):
    plan = _plan(job(spark, data_dir("sf0.001")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "MapInPandas" not in plan


def test_event_type_filter_and_columns_reach_the_scan(spark):
    plan = silver_metrics.daily_order_revenue(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(event_type,item_ordered)" in plan
    assert "ReadSchema: struct<event_type:string,user_id:int,price:decimal(12,2),quantity:int,date:date>" in plan


def test_topic_prefix_reaches_the_scan(spark):
    plan = _plan(source_health.messages_per_topic(spark, data_dir("sf0.001")))
    assert "StringStartsWith(topic,item_)" in plan
