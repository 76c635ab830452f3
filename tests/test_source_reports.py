"""Topic-log reports checked against a plain-Python reading of the same records."""

from __future__ import annotations

import collections
import datetime as dt
import json
import re

import pyarrow.parquet as pq
import pytest
from conftest import data_dir

from eventlake.plans import source_health

ISO = re.compile(
    r"^(\d{4})(?:-(\d{2})(?:-(\d{2})(?:[T ](\d{2}):(\d{2})(?::(\d{2})(\.\d+)?)?(Z|[+-]\d{2}:\d{2})?)?)?)?$"
)
LEADING = re.compile(r"^(\d{4})(?:-(\d{2})(?:-(\d{2}))?)?(?:$|[T ])")
INT32 = range(-(2**31), 2**31)


def _reject_constant(name):
    raise ValueError(name)


def _records(folder):
    rows = pq.read_table(f"{data_dir(folder)}/topic_records.parquet").to_pylist()
    seen, out = set(), []
    for r in rows:
        key = (r["topic"], r["partition"], r["offset"])
        if re.fullmatch(r"item_.*", r["topic"]) and key not in seen:
            seen.add(key)
            out.append(r)
    return out


def _loads(text):
    try:
        return json.loads(text, parse_constant=_reject_constant)
    except ValueError:
        return None


def _instant(text):
    m = ISO.match(text or "")
    if not m:
        return None
    y, mo, d, h, mi, s, frac, zone = m.groups()
    try:
        base = dt.datetime(int(y), int(mo or 1), int(d or 1), int(h or 0), int(mi or 0), int(s or 0),
                           int(((frac or ".0")[1:] + "000000")[:6]))
    except ValueError:
        return None
    if zone and zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        base -= sign * dt.timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
    return base.replace(tzinfo=dt.timezone.utc)


def _text_date(text):
    m = LEADING.match(text or "")
    if not m:
        return None
    try:
        return dt.date(int(m.group(1)), int(m.group(2) or 1), int(m.group(3) or 1))
    except ValueError:
        return None


def _fault(value):
    if value is None or value == b"":
        return "empty"
    obj = _loads(value.decode("utf-8"))
    if not isinstance(obj, dict):
        return "malformed"
    payload = obj.get("payload")
    if payload is None:
        return None
    if not isinstance(payload, dict):
        return "field_type"
    for k in ("user_id", "item_id", "quantity", "rating"):
        v = payload.get(k)
        if v is not None and (isinstance(v, bool) or not isinstance(v, int) or v not in INT32):
            return "field_type"
    v = payload.get("price")
    if v is not None and (isinstance(v, bool) or not isinstance(v, (int, float))):
        return "field_type"
    return None


def _event_time_text(value):
    obj = _loads(value.decode("utf-8")) if value else None
    if not isinstance(obj, dict) or obj.get("timestamp") is None:
        return None
    t = obj["timestamp"]
    return t if isinstance(t, str) else json.dumps(t)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_capture_corrupt_messages(spark, folder):
    got = {(r["topic"], r["partition"], r["offset"]): r["kind"] for r in source_health.capture_corrupt_messages(spark, data_dir(folder)).collect()}
    expected = {}
    for r in _records(folder):
        kind = _fault(r["value"])
        if kind:
            expected[(r["topic"], r["partition"], r["offset"])] = kind
    assert got == expected


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_derive_event_date(spark, folder):
    got = {(r["topic"], r["partition"], r["offset"]): (r["date"], r["utc_date"]) for r in source_health.derive_event_date(spark, data_dir(folder)).collect()}
    expected = {}
    for r in _records(folder):
        text = _event_time_text(r["value"])
        instant = _instant(text)
        expected[(r["topic"], r["partition"], r["offset"])] = (_text_date(text), instant and instant.date())
    assert got == expected


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_late_arrival_report(spark, folder):
    got = {(r["topic"], r["event_date"]): (r["events"], r["late"], r["early"], r["max_lateness_seconds"])
           for r in source_health.late_arrival_report(spark, data_dir(folder)).collect()}
    acc = collections.defaultdict(list)
    for r in _records(folder):
        instant = _instant(_event_time_text(r["value"]))
        if instant is None:
            continue
        arrival = r["timestamp"] if r["timestamp"].tzinfo else r["timestamp"].replace(tzinfo=dt.timezone.utc)
        acc[(r["topic"], instant.date())].append(arrival - instant)
    expected = {}
    for key, lates in acc.items():
        hour = dt.timedelta(hours=1)
        worst = max(lates)
        secs = int(worst.total_seconds()) if worst >= dt.timedelta(0) else -int((-worst).total_seconds())
        expected[key] = (len(lates), sum(x > hour for x in lates), sum(x < dt.timedelta(0) for x in lates), secs)
    assert got == expected


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_redelivery_report(spark, folder):
    got = {r["topic"]: tuple(r)[1:] for r in source_health.redelivery_report(spark, data_dir(folder)).collect()}
    by_topic = collections.defaultdict(lambda: collections.defaultdict(list))
    for r in _records(folder):
        if r["value"] is not None:
            by_topic[r["topic"]][r["value"]].append(r["timestamp"])
    expected = {}
    for topic, values in by_topic.items():
        messages = sum(len(v) for v in values.values())
        gaps = [int((max(v) - min(v)).total_seconds()) for v in values.values() if len(v) > 1]
        expected[topic] = (messages, len(values), messages - len(values), max(gaps) if gaps else None)
    assert got == expected


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_arrival_rate_by_hour(spark, folder):
    got = {(r["topic"], r["hour"].replace(tzinfo=None)): (r["records"], r["bytes"], r["peak_minute_records"])
           for r in source_health.arrival_rate_by_hour(spark, data_dir(folder)).collect()}
    minutes = collections.Counter()
    hours = collections.defaultdict(lambda: [0, 0])
    for r in _records(folder):
        ts = r["timestamp"].astimezone(dt.timezone.utc).replace(tzinfo=None) if r["timestamp"].tzinfo else r["timestamp"]
        hour = ts.replace(minute=0, second=0, microsecond=0)
        minutes[(r["topic"], hour, ts.minute)] += 1
        hours[(r["topic"], hour)][0] += 1
        hours[(r["topic"], hour)][1] += len(r["value"] or b"")
    expected = {
        k: (v[0], v[1], max(n for (t, h, _), n in minutes.items() if (t, h) == k)) for k, v in hours.items()
    }
    assert got == expected
