"""Column functions: JSON parsing, message faults, event time text and UTC fields."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eventlake.functions import (
    event_instant,
    format_event_time,
    message_fault,
    parse_event,
    price_decimal,
    text_date,
    utc_date,
    utc_floor,
)

# Made-up messages for the test: (input text, expected (event_id, event_type, timestamp), expected payload or None)
JSON_CASES = [
    (None, (None, None, None), None),
    ("", (None, None, None), None),
    ("{}", (None, None, None), None),
    ("not json", (None, None, None), None),
    ("null", (None, None, None), None),
    ('[{"event_id":"a"}]', (None, None, None), None),
    ('{"event_id":7,"extra":1}', ("7", None, None), None),
    ('{"EVENT_ID":"a"}', (None, None, None), None),
    ('{"event_id":"a","payload":{"user_id":"42","item_id":3}}', ("a", None, None), {"user_id": None, "item_id": 3}),
    ('{"event_id":"a","payload":{"user_id":3000000000,"item_id":3}}', ("a", None, None), {"user_id": None, "item_id": 3}),
    ('{"event_id":"a","payload":{"rating":4.5,"item_id":3}}', ("a", None, None), {"rating": None, "item_id": 3}),
    ('{"event_id":"a","payload":{"price":"12.5","item_id":3}}', ("a", None, None), {"price": None, "item_id": 3}),
    ('{"event_id":"a","payload":{"price":100,"rating":null}}', ("a", None, None), {"price": 100.0, "rating": None}),
    ('{"event_id":"a","payload":"x"}', ("a", None, None), None),
]


@pytest.mark.parametrize("text,envelope,payload", JSON_CASES)
def test_parse_event_json_cases(spark, text, envelope, payload):
    row = spark.createDataFrame([(text,)], "v string").select(parse_event("v").alias("e")).first()["e"]
    got = (None, None, None) if row is None else (row["event_id"], row["event_type"], row["timestamp"])
    assert got == envelope
    if payload is None:
        assert row is None or row["payload"] is None
    else:
        for key, value in payload.items():
            assert row["payload"][key] == value


def test_single_quoted_json_is_malformed(spark):
    row = spark.createDataFrame([("{'event_id':'a'}",)], "v string").select(parse_event("v").alias("e")).first()["e"]
    assert row is None or row["event_id"] is None


FAULT_CASES = [
    (None, "empty"),
    ("", "empty"),
    ("not json", "malformed"),
    ("null", "malformed"),
    ('[{"event_id":"a1"}]', "malformed"),
    ('{"event_id":"a"', "malformed"),
    ("<html>502</html>", "malformed"),
    ("{}", None),
    ('{"event_id":"a","payload":{"quantity":null,"rating":null}}', None),
    ('{"event_id":7}', None),
    ('{"event_id":"a","payload":"x"}', "field_type"),
    ('{"event_id":"a","payload":{"user_id":"42"}}', "field_type"),
    ('{"event_id":"a","payload":{"item_id":3000000000}}', "field_type"),
    ('{"event_id":"a","payload":{"price":"12.5"}}', "field_type"),
    ('{"event_id":"a","payload":{"quantity":true}}', "field_type"),
]


@pytest.mark.parametrize("text,kind", FAULT_CASES)
def test_message_fault(spark, text, kind):
    df = spark.createDataFrame([(None if text is None else text.encode(),)], "value binary")
    assert df.select(message_fault("value").alias("k")).first()["k"] == kind


DATE_CASES = [
    ("2026-07-05T12:00:00Z", "2026-07-05", "2026-07-05"),
    ("2026-07-05T12:00:00+00:00", "2026-07-05", "2026-07-05"),
    ("2026-07-05T12:00:00.123456+00:00", "2026-07-05", "2026-07-05"),
    ("2026-07-05T23:30:00-05:00", "2026-07-05", "2026-07-06"),
    ("2026-07-05T01:00:00+05:30", "2026-07-05", "2026-07-04"),
    ("2026-07-05Tjunk", "2026-07-05", None),
    ("2026-07", "2026-07-01", "2026-07-01"),
    ("2026", "2026-01-01", "2026-01-01"),
    ("2026-07-05 10:00", "2026-07-05", "2026-07-05"),
    ("2026-02-30T00:00:00Z", None, None),
    ("garbage", None, None),
    ("1741000000", None, None),
    ("05/03/2025 10:00", None, None),
    ("", None, None),
    (None, None, None),
]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_dates_ignore_session_zone(spark, zone):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(t,) for t, _, _ in DATE_CASES], "t string")
        rows = df.select("t", text_date("t").alias("d"), utc_date(event_instant("t")).alias("u")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    got = {r["t"]: (r["d"] and r["d"].isoformat(), r["u"] and r["u"].isoformat()) for r in rows}
    for text, date, utc in DATE_CASES:
        assert got[text] == (date, utc), text


def test_event_instant_reads_zone_and_defaults_to_utc(spark):
    df = spark.createDataFrame(
        [("2025-03-05T23:30:00-05:00",), ("2025-03-05T10:00",), ("2025-03-05T10:00:00.5Z",)], "t string"
    )
    micros = [r[0] for r in df.select(F.unix_micros(event_instant("t"))).collect()]
    base = dt.datetime(2025, 3, 6, 4, 30, tzinfo=dt.timezone.utc).timestamp()
    assert micros[0] == int(base * 1_000_000)
    assert micros[1] == int(dt.datetime(2025, 3, 5, 10, 0, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)
    assert micros[2] == int(dt.datetime(2025, 3, 5, 10, 0, tzinfo=dt.timezone.utc).timestamp() * 1_000_000) + 500_000


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_format_event_time_round_trip(spark, zone):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        micros = [0, 1, 999_999, 1_741_000_000_000_000, 1_741_000_000_123_456, 1_730_611_800_000_000, -1]
        df = spark.createDataFrame([(m,) for m in micros], "m long").select(F.timestamp_micros("m").alias("ts"))
        out = df.select("ts", format_event_time("ts").alias("s"), F.unix_micros(event_instant(format_event_time("ts"))).alias("back"))
        rows = out.collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    texts = [r["s"] for r in rows]
    assert texts[0] == "1970-01-01T00:00:00+00:00"
    assert texts[1] == "1970-01-01T00:00:00.000001+00:00"
    assert texts[4] == "2025-03-03T11:06:40.123456+00:00"
    assert texts[6] == "1969-12-31T23:59:59.999999+00:00"
    assert [r["back"] for r in rows] == micros


def test_utc_floor_hours_and_minutes(spark):
    df = spark.createDataFrame([("2025-03-05T10:59:59.999999+05:30",)], "t string")
    row = df.select(
        F.unix_micros(utc_floor(event_instant("t"), 3600)).alias("h"), F.unix_micros(utc_floor(event_instant("t"), 60)).alias("m")
    ).first()
    start = dt.datetime(2025, 3, 5, 5, 0, tzinfo=dt.timezone.utc).timestamp() * 1_000_000
    assert row["h"] == start
    assert row["m"] == start + 29 * 60 * 1_000_000


def test_price_rounds_half_up_from_float(spark):
    df = spark.createDataFrame([(1299.99,), (100.0,), (49999.99,), (0.125,)], "p float")
    got = [str(r[0]) for r in df.select(price_decimal("p")).collect()]
    assert got == ["1299.99", "100.00", "49999.99", "0.13"]
