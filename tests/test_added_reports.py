"""Reports added for operating the pipeline: watermark delays and restaging previews."""

from __future__ import annotations

import datetime as dt
import math
import os

from conftest import data_dir
from pyspark.sql import functions as F
from eventlake.plans import silver_metrics, source_health
from eventlake.runtime import read_table


def test_watermark_delays_are_observed_lateness_quantiles(spark):
    folder = data_dir("sf0.01")
    report = {r["topic"]: r for r in source_health.watermark_delay_report(spark, folder).collect()}
    lateness = source_health._arrivals(spark, folder).select(
        "topic", ((F.unix_micros("arrival") - F.unix_micros("instant")) / 1e6).alias("s")
    )
    per_topic = {}
    for r in lateness.collect():
        per_topic.setdefault(r["topic"], []).append(r["s"])
    assert set(report) == set(per_topic)
    for topic, values in per_topic.items():
        values.sort()
        n = len(values)
        row = report[topic]
        assert row["events"] == n
        assert row["max_lateness_seconds"] == values[-1]
        for q, col in ((0.5, "p50_lateness_seconds"), (0.99, "p99_lateness_seconds"), (0.999, "p999_lateness_seconds")):
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == row[col]]
            assert ranks and min(abs(r - exact_rank) for r in ranks) <= max(1, 0.001 * n)


def test_items_of_a_large_basket_are_paired_in_parts(spark):
    folder = data_dir("sf0.01")
    whole, split = (silver_metrics.items_bought_together(spark, folder, part_items=n).collect() for n in (10**6, 2))
    assert whole and sorted(whole) == sorted(split)
