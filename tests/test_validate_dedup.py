"""Validation rules, deduplication by event id, and the raw-table reports built on them."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from conftest import data_dir
from pyspark.sql import Row
from pyspark.sql import functions as F
from eventlake.operators.validate import validate_events, with_reject_reason
from eventlake.plans import raw_quality
from eventlake.schema import RAW_SCHEMA

TS = "2025-03-05T10:00:00+00:00"


def raw_row(event_id="e1", event_type="item_viewed", timestamp=TS, topic=None, date="2025-03-05", **payload):
    base = {"user_id": 1, "item_id": 2, "category": "books", "price": 10.5, "quantity": None, "rating": None, "reason": None}
    base.update(payload)
    pl = None if payload.get("_null_payload") else Row(**{k: base[k] for k in ("user_id", "item_id", "category", "price", "quantity", "rating", "reason")})
    return (event_id, event_type, timestamp, pl, topic or event_type, None if date is None else dt.date.fromisoformat(date))


# Made-up raw rows for the test, one per rule and ordering case.
CASES = [
    (raw_row(), None),
    (raw_row(event_id=None), "missing_id"),
    (raw_row(event_id=""), "missing_id"),
    (raw_row(event_type="ITEM_VIEWED", topic="item_viewed"), "unknown_type"),
    (raw_row(event_type=" item_viewed", topic="item_viewed"), "unknown_type"),
    (raw_row(event_type=None, topic="item_viewed"), "unknown_type"),
    (raw_row(event_type="item_shared"), "unknown_type"),
    (raw_row(topic="item_other"), "topic_mismatch"),
    (raw_row(timestamp="garbage", date=None), "bad_timestamp"),
    (raw_row(timestamp="2025-02-30T00:00:00Z", date=None), "bad_timestamp"),
    (raw_row(timestamp="2025-03-05Tjunk"), "bad_timestamp"),
    (raw_row(timestamp=None, date=None), "bad_timestamp"),
    (raw_row(timestamp="2025-03-05T23:30:00-05:00"), None),
    (raw_row(_null_payload=True), "missing_field"),
    (raw_row(price=None), "missing_field"),
    (raw_row(category=None), "missing_field"),
    (raw_row(event_type="item_ordered"), "bad_quantity"),
    (raw_row(event_type="item_ordered", quantity=0), "bad_quantity"),
    (raw_row(event_type="item_ordered", quantity=2), None),
    (raw_row(quantity=1), "bad_quantity"),
    (raw_row(event_type="item_rated", rating=6), "bad_rating"),
    (raw_row(event_type="item_rated"), "bad_rating"),
    (raw_row(event_type="item_rated", rating=5), None),
    (raw_row(rating=3), "bad_rating"),
    (raw_row(event_type="item_reported", reason="Spam"), "bad_reason"),
    (raw_row(event_type="item_reported"), "bad_reason"),
    (raw_row(event_type="item_reported", reason="spam"), None),
    (raw_row(reason="spam"), "bad_reason"),
    # The first failing rule names the reject.
    (raw_row(event_id=None, event_type="x", timestamp="garbage"), "missing_id"),
    (raw_row(topic="item_other", timestamp="garbage", price=None), "topic_mismatch"),
]


def test_each_rule_and_its_order(spark):
    df = spark.createDataFrame([c[0] for c in CASES], RAW_SCHEMA)
    got = [r["reject_reason"] for r in with_reject_reason(df).collect()]
    assert got == [c[1] for c in CASES]


def test_valid_plus_rejected_is_input(spark):
    raw = raw_quality.load_raw(spark, data_dir("odd"))
    valid, rejected = validate_events(raw)
    assert valid.count() + rejected.count() == raw.count()
    assert rejected.filter(F.col("reject_reason").isNull()).count() == 0


def test_undated_rows_always_rejected(spark):
    raw = raw_quality.load_raw(spark, data_dir("odd"))
    triaged = raw_quality.undated_rejects(raw)
    assert triaged.count() == raw.filter(F.col("date").isNull()).count()
    assert triaged.filter(F.col("reject_reason").isNull()).count() == 0


def test_data_quality_columns_add_up(spark):
    dq = raw_quality.data_quality_daily(spark, data_dir("odd"))
    reasons = ["missing_id", "unknown_type", "topic_mismatch", "bad_timestamp", "missing_field", "bad_quantity", "bad_rating", "bad_reason"]
    for r in dq.collect():
        assert r["valid"] + sum(r[c] for c in reasons) == r["rows"]


def brute_first(rows, key, order):
    best = {}
    for r in rows:
        k = r[key]
        if k not in best or order(r) < order(best[k]):
            best[k] = r
    return best


def test_dedup_raw_keeps_idless_rows_and_earliest_instant(spark, tables):
    folder, add = tables
    rows = [
        raw_row(event_id="a", timestamp="2025-03-05T10:00:00+00:00"),
        raw_row(event_id="a", timestamp="2025-03-05T11:00:00+02:00"),  # 09:00 UTC: earlier instant wins
        raw_row(event_id="a", timestamp="garbage", date=None),
        raw_row(event_id="b", timestamp="garbage", date=None),
        raw_row(event_id="b", timestamp="garbage", date=None, user_id=0),
        raw_row(event_id=None),
        raw_row(event_id=None),
        raw_row(event_id=""),
    ]
    add("raw_events", spark.createDataFrame(rows, RAW_SCHEMA))
    out = raw_quality.dedup_raw_events(spark, folder)
    assert out.count() == 5
    a = out.filter("event_id = 'a'").first()
    assert a["timestamp"] == "2025-03-05T11:00:00+02:00"
    assert out.filter("event_id = 'b'").first()["user_id"] == 0
    assert out.filter(F.col("event_id").isNull() | (F.col("event_id") == "")).count() == 3


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_daily_topic_revenue_counts_every_row(spark, folder):
    path = data_dir(folder)
    out = raw_quality.daily_topic_revenue(spark, path)
    assert out.agg(F.sum("events")).first()[0] == raw_quality.load_raw(spark, path).count()


@pytest.mark.parametrize("bucket_seconds", [60, 3600, 86_400])
def test_sessions_do_not_depend_on_bucket_width(spark, bucket_seconds):
    from eventlake.plans.behaviour import sessionize
    from eventlake.plans.silver_metrics import load_silver

    silver = load_silver(spark, data_dir("odd"))
    expected = sorted(map(tuple, sessionize(silver, bucket_seconds=10**9).collect()))
    assert sorted(map(tuple, sessionize(silver, bucket_seconds=bucket_seconds).collect())) == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_data_quality_matches_row_level_validation(spark, folder):
    import collections

    rows = raw_quality.validate_raw_events(spark, data_dir(folder)).collect()
    reasons = ["missing_id", "unknown_type", "topic_mismatch", "bad_timestamp", "missing_field", "bad_quantity", "bad_rating", "bad_reason"]
    expected = collections.defaultdict(lambda: collections.Counter())
    seen = collections.Counter()
    for r in rows:
        c = expected[r["date"]]
        c["rows"] += 1
        if r["reject_reason"] is None:
            c["valid"] += 1
            seen[(r["date"], r["event_id"])] += 1
            if seen[(r["date"], r["event_id"])] > 1:
                c["duplicates"] += 1
        else:
            c[r["reject_reason"]] += 1
    got = {r["date"]: r for r in raw_quality.data_quality_daily(spark, data_dir(folder)).collect()}
    assert set(got) == set(expected)
    for d, c in expected.items():
        assert [got[d][k] for k in ["rows", "valid", *reasons, "duplicates"]] == [c[k] for k in ["rows", "valid", *reasons, "duplicates"]]
