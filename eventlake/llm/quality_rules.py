"""Reject documents of poor quality: fixed rules first, then documents unlike the rest of their language and source.

Method: robust multivariate outliers.  Per language and source, the
minimum-covariance-determinant estimate finds the centre and spread of the most
concentrated part of the documents' statistics; a document far from the centre in
Mahalanobis distance is rejected.  All of it is DataFrame expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.llm.words import SEPARATORS
from eventlake.runtime import broadcast_if_small, cut_lineage

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
WINDOW_WORDS = 5

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _let(value: Column, body) -> Column:
    """``body(value)`` with the value computed once per row, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _repeat_words(words: Column) -> Column:
    """Words covered by windows of five words that occur at least twice among ``words``."""

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = _let(placed, lambda p: F.filter(p, lambda x, j: F.coalesce(F.get(p, j - 1)["h"] == x["h"], F.lit(False)) | F.coalesce(F.get(p, j + 1)["h"] == x["h"], F.lit(False))))
        starts = F.sort_array(F.transform(twice, lambda x: x["i"]))
        widths = _let(starts, lambda s: F.transform(s, lambda at, j: F.least(F.lit(WINDOW_WORDS), F.coalesce(F.get(s, j + 1) - at, F.lit(WINDOW_WORDS)))))
        return F.aggregate(widths, F.lit(0), lambda total, width: total + width)

    def windows(w: Column) -> Column:
        return F.transform(F.slice(w, 1, F.greatest(F.size(w) - (WINDOW_WORDS - 1), F.lit(0))), lambda word, i: F.xxhash64(word, *(F.get(w, i + k) for k in range(1, WINDOW_WORDS))))

    # Most texts repeat nothing; only the others are sorted.
    return _let(_let(words, windows), lambda hashes: F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(covered(hashes)))


def text_counts(text: Column) -> dict[str, Column]:
    """Counts of one text; all are 0 for a null text.

    ``word_chars`` counts characters in words, ``n_symbols`` characters of
    ``#*$%&|<>``, ``n_dup_lines`` lines with a word that equal an earlier line, and
    ``n_repeat_words`` words in five-word windows that the text has at least twice.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, SEPARATORS), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return {
        "n_words": F.size(words).cast("long"),
        "word_chars": F.length(F.array_join(words, "")).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long"),
        "n_dup_lines": _let(lines, lambda found: F.size(found) - F.size(F.array_distinct(found))).cast("long"),
        "n_repeat_words": _repeat_words(words).cast("long"),
    }


# Spread that is never an outlier by itself, added to each statistic's estimate: a group may agree exactly.
TOLERANCES = {"symbols": 0.03, "word_length": 0.05, "repeats": 0.1}
# Squared distances of normal data exceed the first once in a million (chi-squared, three statistics); half are below the second.
MAX_DISTANCE = 30.7
MEDIAN_DISTANCE = 2.366
# A statistic of a text with this many words is trusted about 70 % as much as one of a very long text.
HALF_EVIDENCE_WORDS = 50
# Concentration ends when no cohort's spread falls below this share of its smallest so far.
SETTLED = 0.999

_NAMES = tuple(TOLERANCES)
_PAIRS = [(i, j) for i in range(len(_NAMES)) for j in range(i + 1)]
_ACCURACY = 1000


def _statistics() -> list[Column]:
    """Transformed statistics of a text with words: shares on a square-root scale, word length on a log scale."""
    values = {
        "symbols": F.sqrt(F.col("n_symbols") / F.greatest("word_chars", "n_symbols")),
        "word_length": F.log(F.col("word_chars") / F.col("n_words")),
        "repeats": F.sqrt(F.col("n_repeat_words") / F.col("n_words")),
    }
    return [values[name].alias(name) for name in _NAMES]


def _squared_distance() -> Column:
    """Mahalanobis distance, squared: forward substitution with the group's Cholesky root."""
    steps: list[Column] = []
    for i, name in enumerate(_NAMES):
        rest = F.col(name) - F.col(f"centre{i}")
        for j, step in enumerate(steps):
            rest = rest - F.col(f"root{i}{j}") * step
        steps.append(rest / F.col(f"root{i}{i}"))
    return reduce(lambda total, step: total + step * step, steps, F.lit(0.0))


def _estimate(points: DataFrame) -> DataFrame:
    """Per cohort of ``points``: their centre, the Cholesky root of their covariance widened by the tolerances, and its ``spread`` (the determinant's root)."""
    products = [F.avg(F.col(_NAMES[i]) * F.col(_NAMES[j])).alias(f"product{i}{j}") for i, j in _PAIRS]
    out = points.groupBy("cohort").agg(*(F.avg(name).alias(f"centre{i}") for i, name in enumerate(_NAMES)), *products)
    for i, j in _PAIRS:
        rest = F.col(f"product{i}{j}") - F.col(f"centre{i}") * F.col(f"centre{j}")
        if i == j:
            rest = F.greatest(rest, F.lit(0.0)) + F.lit(TOLERANCES[_NAMES[i]] ** 2)
        for k in range(j):
            rest = rest - F.col(f"root{i}{k}") * F.col(f"root{j}{k}")
        out = out.withColumn(f"root{i}{j}", F.sqrt(rest) if i == j else rest / F.col(f"root{j}{j}"))
    spread = reduce(lambda total, i: total * F.col(f"root{i}{i}"), range(len(_NAMES)), F.lit(1.0))
    return out.withColumn("spread", spread).drop(*(f"product{i}{j}" for i, j in _PAIRS))


def _closest_half(points: DataFrame) -> DataFrame:
    """The half of each cohort with the smallest ``distance``."""
    middle = points.groupBy("cohort").agg(F.percentile_approx("distance", 0.5, _ACCURACY).alias("middle"))
    middle = broadcast_if_small(cut_lineage(points.sparkSession, middle, "quality-middle"))
    return points.join(middle, "cohort").where(F.col("distance") <= F.col("middle")).drop("middle")


def judge_documents(docs: DataFrame, key: str = "doc_id", cohort: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """Per document: the counts of its text, whether the fixed rules reject it, its ``distance`` and whether it is ``kept``.

    Fixed rules: fewer than 10 words, or more than 20 % of them in repeated
    windows.  A null or empty text fails.  The others are compared with their
    cohort (nulls in its columns are a value of their own); ``distance`` is null
    where the fixed rules decide.  Repeated rows are judged alike.
    """
    spark = docs.sparkSession
    named = docs.select(F.col(key).alias("key"), F.struct(*cohort).alias("cohort"), F.col("text"))
    counted = named.select("key", "cohort", *(value.alias(name) for name, value in text_counts(F.col("text")).items()))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    # The texts are read once; what follows works on a few numbers per document.
    counted = cut_lineage(spark, counted.withColumn("base_failed", failed), "quality-counts")

    points = counted.where(~F.col("base_failed")).select("cohort", "n_words", *_statistics())
    middles = points.groupBy("cohort").agg(*(F.percentile_approx(name, 0.5, _ACCURACY).alias(f"middle{i}") for i, name in enumerate(_NAMES)))
    # One row per cohort goes to all documents: a cohort may hold a third of them.
    middles = broadcast_if_small(cut_lineage(spark, middles, "quality-middles"))

    def centred(rows: DataFrame) -> DataFrame:
        """Statistics as deviations from the cohort's medians, smaller where a short text gives little evidence."""
        trust = F.sqrt(F.col("n_words") / (F.col("n_words") + HALF_EVIDENCE_WORDS))
        shifted = {name: (F.col(name) - F.col(f"middle{i}")) * trust for i, name in enumerate(_NAMES)}
        return rows.join(middles, "cohort").withColumns(shifted).drop(*(f"middle{i}" for i in range(len(_NAMES))))

    points = centred(points)
    near = reduce(lambda total, name: total + F.pow(F.col(name) / TOLERANCES[name], 2), _NAMES, F.lit(0.0))
    subset = _closest_half(points.withColumn("distance", near))
    least = points.select("cohort").distinct().withColumn("least", F.lit(float("inf")))
    while True:
        estimate = cut_lineage(spark, _estimate(subset).join(least, "cohort"), "quality-estimate")
        measured = points.join(broadcast_if_small(estimate), "cohort").withColumn("distance", _squared_distance()).select("cohort", *_NAMES, "distance")
        if estimate.where(F.col("spread") < SETTLED * F.col("least")).isEmpty():
            break
        least = estimate.select("cohort", F.least("least", "spread").alias("least"))
        subset = _closest_half(measured)
    # The closest half is less spread than the whole: distances are scaled so that their median is that of normal data.
    middle = measured.groupBy("cohort").agg(F.greatest(F.percentile_approx("distance", 0.5, _ACCURACY) / MEDIAN_DISTANCE, F.lit(1.0)).alias("scale"))
    limits = broadcast_if_small(cut_lineage(spark, estimate.join(middle, "cohort"), "quality-limits"))

    good = counted.where(~F.col("base_failed"))
    judged = centred(good.select("key", "cohort", *COUNTS, "base_failed", *_statistics())).join(limits, "cohort")
    judged = judged.withColumn("distance", _squared_distance() / F.col("scale"))
    rest = counted.where("base_failed").withColumn("distance", F.lit(None).cast("double"))
    columns = [F.col("key").alias(key), *COUNTS, "base_failed", "distance"]
    return judged.select(columns).union(rest.select(columns)).withColumn("kept", F.coalesce(F.col("distance") <= MAX_DISTANCE, F.lit(False)))
