"""URL lists against a search through all entries, and benchmark items without an id of their own; all rows are made up."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from eventlake.llm.decontamination import find_benchmark_texts
from eventlake.llm.url_filter import filter_urls

from .conftest import sentence


@pytest.mark.parametrize("zone", ["UTC", "Asia/Tokyo"])
def test_lists_against_a_search_through_all_entries(spark, zone):
    draw, start = random.Random(4), dt.date(2025, 3, 1)
    patterns = ["a.org", "b.a.org", "a.org/x", "b.a.org/x/y", "c.net"]
    entries = {(draw.choice("pq"), draw.choice(patterns), start + dt.timedelta(draw.randrange(20))): draw.random() < 0.6 for _ in range(60)}
    captures = [(i, draw.choice(["a.org", "b.a.org", "z.b.a.org", "xa.org", "c.net"]), draw.choice(["", "/x", "/x/y/z", "/xy"]), draw.randrange(25 * 24)) for i in range(300)]

    def expected(host: str, path: str, day: dt.date) -> str | None:
        url, found = f"{host}{path}/", []
        for category, pattern in {key[:2] for key in entries}:
            upto = [entry for entry in entries if entry[:2] == (category, pattern) and entry[2] <= day]
            name, _, steps = pattern.partition("/")
            covers = (host == name or host.endswith(f".{name}")) and (not steps or url.removeprefix(f"{host}/").startswith(f"{steps}/"))
            if upto and entries[max(upto, key=lambda entry: entry[2])] and covers:
                found.append(pattern)
        return max(found, key=lambda pattern: (len(pattern), pattern), default=None)

    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        rows = [(i, f"https://{host}{path}", 1740787200 + 3600 * hour, "kept", "too") for i, host, path, hour in captures]
        table = spark.createDataFrame(rows, "id int, url string, second long, _site string, _day string").withColumn("fetched_at", F.timestamp_seconds("second"))
        lists = spark.createDataFrame([(*key, listed) for key, listed in entries.items()], "category string, pattern string, day date, listed boolean")
        found = {row.id: row for row in filter_urls(table, lists).select("id", "blocked", "rule.pattern", "_site", "_day").collect()}
        assert filter_urls(table, lists.limit(0)).where("blocked").count() == filter_urls(table.limit(0), lists).count() == 0
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    for i, host, path, hour in captures:
        want = expected(host, path, start + dt.timedelta(hours=hour))
        assert (found[i].blocked, found[i].pattern, found[i]._site, found[i]._day) == (want is not None, want, "kept", "too")


def test_items_without_an_id_of_their_own(spark):
    texts = [sentence(seed, 40) for seed in range(4)]
    benchmark = spark.createDataFrame([(None, texts[0]), (1, texts[1]), (1, texts[2]), (2, texts[3]), (2, texts[3])], "item_id long, text string")
    docs = spark.createDataFrame([(i, f"{sentence(50 + i, 30)} {text}") for i, text in enumerate(texts)] + [(9, sentence(99, 80))], "doc_id long, text string")
    found = find_benchmark_texts(docs, benchmark).select("doc_id", "item_id").collect()
    assert sorted(map(tuple, found)) == [(0, None), (1, 1), (2, 1), (3, 2)]
