"""Personal data, quality, duplicates, repeated passages, benchmark texts and URL lists against brute force."""

from __future__ import annotations

import collections
import datetime
import re

import numpy as np
import pyarrow as pa
import xxhash
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventlake.llm import quality_classifier
from eventlake.llm.components import connected_components
from eventlake.llm.decontamination import find_benchmark_texts
from eventlake.llm.personal_data import PATTERN_KINDS, find_spans, luhn, mask_text, masked, personal_data
from eventlake.llm.quality_rules import COUNTS, MEDIAN_DISTANCE, SETTLED, TOLERANCES, judge_documents
from eventlake.llm.simhash import group_near_duplicates, link_fingerprints
from eventlake.llm.substring_dedup import remove_repeated_passages
from eventlake.llm.url_filter import filter_urls

from .conftest import sentence

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind: str, found: str) -> bool:
    digits = re.sub("[^0-9]", "", found)
    return {
        "email": True,
        "ip": kind == "ip" and all(int(part) < 256 for part in found.split(".")),
        "card": 16 <= len(digits) <= 19 and luhn(digits),
        "phone": 8 <= len(digits) <= 15,
    }[kind]


@given(st.text(st.sampled_from("12345.@+- ()ab%:\n"), max_size=60) | st.from_regex(r"([0-9]{4}[ -]?){4}[0-9]{0,3}|(\+?[0-9]{1,3}[. ]){3,5}[0-9]", fullmatch=True))
def test_anchors_find_what_the_patterns_find(text):
    want = [(kind, m.start(), m.end()) for kind, pattern in PATTERNS.items() for m in re.finditer(pattern, text) if valid(kind, m[0])]
    assert [span for span in find_spans(text) if span[0] in PATTERN_KINDS] == want


def test_identifiers_after_cues_and_masks(spark):
    # Made-up identifiers and credentials.
    text = "Account no. DE44500105175407324931, token = \"abcdef0123456789\", ftp://me:pass@host/x, mail a@b.example.com or +49 (30) 1234567; my account is closed."
    assert mask_text(text) == 'Account no. <account>, token = "<secret>", ftp://<login>@host/x, mail <email> or <phone>; my account is closed.'
    rows = spark.createDataFrame([(text,), (None,), ("",), ("clean text",)], "text string")
    assert [r[0] for r in rows.select(masked(F.col("text"))).collect()] == [mask_text(text), None, "", "clean text"]
    assert [len(r[0]) for r in rows.select(personal_data(F.col("text"))).collect()] == [5, 0, 0, 0]


def plain_counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
    windows = collections.Counter(zip(*(words[i:] for i in range(5)), strict=False))
    covered = {i + k for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for k in range(5)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_quality_counts_and_fixed_rules(docs, texts):
    rows = sorted(judge_documents(docs).collect())
    assert [tuple(row[name] for name in COUNTS) for row in rows] == [plain_counts(text) for text in texts]
    for row in rows:
        assert row.base_failed == (row.n_words < 10 or 100 * row.n_repeat_words > 20 * row.n_words)
        assert not (row.base_failed and row.kept) and (row.distance is None) == row.base_failed


def test_outliers_of_a_cohort_are_rejected(spark):
    junk = [" ".join(word + "$$$" for word in sentence(i, 60).split()) for i in range(5)]
    rows = [(i, text, "en", None) for i, text in enumerate([*junk, *(sentence(i, 20 + 5 * i) for i in range(100, 160))])]
    judged = judge_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert sorted(row.doc_id for row in judged.where("NOT kept").collect()) == [0, 1, 2, 3, 4]


def plain_distances(words: np.ndarray, chars: np.ndarray, symbols: np.ndarray, repeats: np.ndarray) -> np.ndarray:
    """Robust distances of one cohort, with numpy."""

    def middle(values: np.ndarray) -> np.ndarray:
        return np.sort(values, axis=0)[(len(values) + 1) // 2 - 1]

    points = np.stack([np.sqrt(symbols / np.maximum(chars, symbols)), np.log(chars / words), np.sqrt(repeats / words)], 1)
    points = (points - middle(points)) * np.sqrt(words / (words + 50))[:, None]
    widths = np.array([*TOLERANCES.values()])
    distance, least = ((points / widths) ** 2).sum(1), np.inf
    while True:
        half = points[distance <= middle(distance)]
        spread = np.cov(half.T, bias=True) + np.diag(widths**2)
        away = points - half.mean(0)
        distance = (away @ np.linalg.inv(spread) * away).sum(1)
        size = np.sqrt(np.linalg.det(spread))
        if size >= SETTLED * least:
            return distance / max(middle(distance) / MEDIAN_DISTANCE, 1)
        least = min(least, size)


def test_distances_equal_a_plain_estimate(spark):
    """Invented texts with more or fewer symbols, long words and repetition."""
    texts = [" ".join([sentence(i, 30 + 7 * i), "#" * (i % 9), "longerword " * (i % 5), *[sentence(i, 6)] * (i % 3)]) for i in range(61)]
    rows = judge_documents(spark.createDataFrame([(i, t, "en", "s") for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string"))
    rows = rows.where("NOT base_failed").collect()
    counts = [np.array([row[name] for row in rows], float) for name in ("n_words", "word_chars", "n_symbols", "n_repeat_words")]
    assert len(rows) > 50
    np.testing.assert_allclose([row.distance for row in rows], plain_distances(*counts), rtol=1e-6, atol=1e-9)


def plain_fingerprint(text: str | None) -> int:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_duplicates(docs, texts):
    prints = [plain_fingerprint(text) for text in texts]
    component = list(range(len(prints)))
    for _ in prints:
        component = [min(component[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 3) for p in prints]
    rows = sorted(group_near_duplicates(docs).collect())
    assert [row.fingerprint % 2**64 for row in rows] == prints
    assert [row.component_id for row in rows] == component


def test_fingerprints_link_across_tiles(spark):
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 2**64, 6, np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (6, 60, 3), np.uint64)
    prints = np.unique(centres[:, None] ^ np.bitwise_xor.reduce(flips, axis=2))
    label = np.arange(len(prints))
    near = np.bitwise_count(prints[:, None] ^ prints) <= 3
    for _ in prints:
        label = np.array([label[row].min() for row in near])
    edges = link_fingerprints(spark.createDataFrame([(int(p),) for p in prints.view(np.int64)], "fingerprint long"), 3)
    found = dict(connected_components(edges).collect())
    groups = {frozenset(np.flatnonzero(label == x).tolist()) for x in set(label)}
    own = [found.get(int(p), int(p)) for p in prints.view(np.int64)]
    assert {frozenset(i for i, x in enumerate(own) if x == y) for y in set(own)} == groups


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, 100 + i) for i in range(1, 30)] + [(200, 201), (201, 200), (300, 300)]
    found = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {i: 1 for i in range(1, 41)} | {i: 100 for i in range(100, 130)} | {200: 200, 201: 200}


def test_repeated_passages(docs, texts):
    split = [(text or "").encode().split() for text in texts]
    size = 35
    times = collections.Counter(tuple(words[i : i + size]) for words in split for i in range(len(words) - size + 1))
    want = []
    for words in split:
        gone = {i + k for i in range(len(words) - size + 1) if times[tuple(words[i : i + size])] > 1 for k in range(size)}
        want.append((len(words), len(gone), b" ".join(word for i, word in enumerate(words) if i not in gone).decode()))
    for chunk_chars in (2000, 10**9):
        rows = sorted(remove_repeated_passages(docs, chunk_chars=chunk_chars).collect())
        assert [(row.n_words, row.n_removed, row.text) for row in rows] == want


def test_benchmark_texts_in_any_order(spark):
    item = sentence(50, 40)
    words = item.split()
    turned = " ".join([*words[25:], *words[:25]])
    rows = [(1, f"{sentence(51, 90)} {item.upper()}! {sentence(52, 30)}"), (2, f"{sentence(53, 30)}, {turned}"), (3, sentence(54, 300)), (4, " ".join(words[:12])), (5, None), (6, ""), (1, item)]
    benchmark = spark.createDataFrame([(7, item), (8, "too short"), (9, None)], "item_id long, text string")
    found = find_benchmark_texts(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    assert sorted((row.doc_id, row.item_id, row.coverage, row.n_tiles) for row in found) == [(1, 7, 1.0, 1), (1, 7, 1.0, 1), (2, 7, 1.0, 2)]


def test_url_lists_apply_on_the_day_of_the_fetch(spark):
    day = datetime.date
    entries = [("ads", "Bad.example.com", day(2025, 1, 10), True), ("ads", "bad.example.com", day(2025, 2, 1), False), ("spam", "ok.example.com/spam/", day(2025, 1, 1), True), ("ads", None, day(2025, 1, 1), True), ("ads", "x", None, True), ("spam", "deep.example.com/a/b", day(2025, 1, 1), True)]
    captures = [
        ("http://bad.example.com/a", "2025-01-09 23:59:59", None), ("https://u:p@www.BAD.example.com:8080", "2025-01-10 00:00:00", "bad.example.com"),
        ("http://bad.example.com", "2025-02-01 00:00:00", None), ("http://ok.example.com/spam/x?y", "2025-03-01 10:00:00", "ok.example.com/spam"),
        ("http://ok.example.com/spammer", "2025-03-01 10:00:00", None), ("http://notbad.example.com/", "2025-01-15 10:00:00", None),
        ("http://www.deep.example.com/a/b/c", "2025-01-15 10:00:00", "deep.example.com/a/b"), ("http://deep.example.com/a/c", "2025-01-15 10:00:00", None),
        (None, "2025-01-15 10:00:00", None), ("http://bad.example.com", None, None), ("no address", "2025-01-15 10:00:00", None),
    ]
    table = spark.createDataFrame([(i, url, time, "own") for i, (url, time, _) in enumerate(captures * 2)], "page_id long, url string, fetched_at string, rule string")
    lists = spark.createDataFrame(entries, "category string, pattern string, day date, listed boolean")
    rows = sorted(filter_urls(table.withColumn("fetched_at", F.to_timestamp("fetched_at")), lists).select("page_id", "blocked", "rule.pattern").collect())
    assert [row.pattern for row in rows] == [want for _, _, want in captures] * 2
    assert all(row.blocked == (row.pattern is not None) for row in rows)


def test_labellers_are_trusted_by_how_they_agree():
    rng = np.random.default_rng(0)
    truth = rng.random(4000) < 0.3
    votes = np.stack([np.where(rng.random(4000) < right, truth, ~truth) for right in (0.95, 0.9, 0.9, 0.55)], 1).astype(int)
    patterns, which, counts = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    chances = quality_classifier.label_probabilities(patterns, counts.astype(float))[which.ravel()]
    assert ((chances > 0.5) == truth).mean() > 0.96


def test_scores_of_held_out_labels(spark):
    import os

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    held_out = labels.where(~quality_classifier.for_learning(F.col("doc_id"))).withColumnRenamed("quality", "good")
    rows = quality_classifier.score_documents(docs, labels).join(held_out, "doc_id").join(docs.select("doc_id", "lang"), "doc_id").toPandas()
    clean = rows[(rows.good == 1) & (rows.toxic == 0)]
    assert clean.kept.mean() > 0.98
    assert rows[rows.good == 0].kept.mean() < 0.05
    assert rows[rows.toxic == 1].kept.mean() < 0.1
    assert rows[(rows.toxic == 1) & (rows.lang != "en")].kept.mean() < 0.15


def test_rare_insults_in_a_small_table_are_found(spark):
    # Made-up abuse: each insult is in a few documents only.
    insults = ["idiot scum", "moron trash", "stupid loser", "fool creep", "clown ugly"]
    rows = [(i, f"{sentence(i, 60)} {insults[i % 5] if i < 20 else ''}", "en") for i in range(200)]
    scored = quality_classifier.score_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert sorted(row.doc_id for row in scored.where("abuse >= 0.5 AND NOT kept").collect()) == list(range(20))


def test_repeated_words_and_passages_are_measured():
    words = sentence(5, 40).split()
    texts = [" ".join(words), " ".join(word for word in words for _ in range(4)), "\n".join([" ".join(words)] * 5), None, ""]
    shares = quality_classifier.repeated_share(pa.array(texts))
    assert shares[0] < 0.3 and min(shares[1:3]) > 0.7 and list(shares[3:]) == [0, 0]


def test_empty_tables(spark, no_docs, docs):
    nothing = spark.createDataFrame([], "item_id long, text string")
    for made in (judge_documents(no_docs), group_near_duplicates(no_docs), remove_repeated_passages(no_docs), find_benchmark_texts(no_docs, nothing), quality_classifier.score_documents(no_docs), find_benchmark_texts(docs, nothing)):
        assert made.count() == 0
