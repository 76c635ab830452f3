"""Mended messages against a plain computation, repairs that land once, and tables rebuilt from records in any order."""

from __future__ import annotations

import json
import re

import pytest
from conftest import data_dir
from eventlake.plans import recovery
from eventlake.plans.ingest_jobs import new_target
from eventlake.schema import TOPIC_RECORD_SCHEMA

GOOD = {"user_id": 1, "item_id": 2, "category": "toys", "price": 10.5}


def message(kind, **payload):
    """A made-up message; a type of ``...`` is left out."""
    event = {"event_id": "a", "event_type": kind, "timestamp": "2025-03-05T10:00:00Z", "payload": GOOD | payload}
    return {name: value for name, value in event.items() if value is not ...}


@pytest.mark.parametrize(
    ("topic", "sent", "mended"),
    [
        ("item_liked", message("item_liked"), None),  # nothing is wrong with it
        ("item_liked", message(" Item_LIKED "), {}),
        ("item_liked", message(None), {}),
        ("item_liked", message(...), {}),
        ("item_liked", message("item_viewed"), None),
        ("item_liked", message("item_liked", user_id="007"), {"user_id": 7}),
        ("item_liked", message("item_liked", user_id="٣"), None),
        ("item_liked", message("item_liked", user_id="7\n"), None),
        ("item_liked", message("item_liked", item_id="99999999999"), None),
        ("item_liked", message("item_liked", item_id=2.5), None),
        ("item_liked", message("item_liked", price="12.25"), {"price": 12.25}),
        ("item_liked", message("item_liked", price="12."), None),
        ("item_liked", message("item_liked", quantity=3, rating="5", reason="x"), {}),
        ("item_ordered", message("ITEM_ORDERED", quantity="3", rating=1), {"quantity": 3}),
        ("item_ordered", message("item_ordered", quantity="0"), None),
        ("item_rated", message("item_rated", rating="6"), None),
        ("item_reported", message("item_reported", reason=" Spam"), {"reason": "spam"}),
    ],
)
def test_only_certain_faults_are_mended(spark, topic, sent, mended):
    value = json.dumps(sent).encode()
    records = spark.createDataFrame([(None, value, topic, 0, 1, None, 0)], TOPIC_RECORD_SCHEMA)
    found = [(row.event_type, {name: value for name, value in row.payload.asDict().items() if value is not None}) for row in recovery.mend_messages(records).collect()]
    assert found == ([] if mended is None else [(topic, GOOD | mended)]), re.sub(r"\s+", " ", str(sent))


def test_repairs_land_once(spark):
    records = spark.read.parquet(data_dir("odd") + "/topic_records.parquet").where("topic = 'item_ordered'").dropDuplicates(["partition", "offset"])
    mended, target = recovery.mend_messages(records), new_target(spark, "repairs")
    some = mended.where("offset % 2 = 0")
    assert recovery.land_repairs(spark, some, target) == some.count() > 0
    assert recovery.land_repairs(spark, mended, target) == mended.where("offset % 2 = 1").count() > 0
    assert recovery.land_repairs(spark, mended, target) == 0
    assert spark.table(target.table).count() == mended.count()
