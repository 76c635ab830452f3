"""Approximate metrics stay within their stated bounds of the exact answers."""

from __future__ import annotations

import math

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from eventlake.plans import approx
from eventlake.plans.silver_metrics import load_silver, normalised_category


def _within(estimate, exact):
    return estimate == exact if exact < 100 else abs(estimate - exact) <= 0.05 * exact


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_daily_active_users(spark, folder):
    silver = load_silver(spark, data_dir(folder))
    exact = {(r[0], r[1]): r[2] for r in silver.groupBy("date", "event_type").agg(F.countDistinct("user_id")).collect()}
    got = {(r[0], r[1]): r[2] for r in approx.approx_daily_active_users(spark, data_dir(folder)).collect()}
    assert set(got) == set(exact)
    assert all(_within(got[k], exact[k]) for k in exact)


def test_groups_larger_than_the_sketch(spark):
    rows = spark.range(60_000).select((F.col("id") % 2).alias("g"), (F.col("id") % 50_000).alias("v"))
    got = {r["g"]: r["n"] for r in approx.approx_distinct(rows, ["g"], "v", "n", bits=12).collect()}
    assert all(abs(got[g] - 25_000) <= 0.05 * 25_000 for g in (0, 1))


def test_price_quantiles_are_prices_near_the_exact_rank(spark):
    folder = data_dir("sf0.01")
    silver = load_silver(spark, folder).select(normalised_category().alias("c"), F.col("price").cast("double").alias("p"))
    prices = {}
    for r in silver.collect():
        prices.setdefault(r["c"], []).append(r["p"])
    got = {r["category"]: r for r in approx.approx_price_quantiles(spark, folder).collect()}
    assert set(got) == set(prices)
    for c, values in prices.items():
        values.sort()
        n = len(values)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            exact_rank = math.ceil(q * n)
            v = got[c][col]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            close_rank = ranks and min(abs(r - exact_rank) for r in ranks) <= 0.01 * n
            close_value = abs(v - values[exact_rank - 1]) <= 0.05 * values[exact_rank - 1]
            assert close_rank or close_value


def test_heavy_hitters(spark):
    folder = data_dir("odd")
    silver = load_silver(spark, folder)
    counts = silver.groupBy("date", "item_id").count().collect()
    totals = {}
    for r in counts:
        totals[r["date"]] = totals.get(r["date"], 0) + r["count"]
    got = {(r["date"], r["item_id"]): r["events"] for r in approx.approx_heavy_hitter_items(spark, folder).collect()}
    for r in counts:
        key, n, total = (r["date"], r["item_id"]), r["count"], totals[r["date"]]
        if n >= 0.01 * total:
            assert key in got and abs(got[key] - n) <= 0.001 * total
        if n < 0.005 * total:
            assert key not in got
