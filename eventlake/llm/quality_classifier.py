"""Score documents for poor quality and abuse with few or no labelled examples.

Method: a weak-label model.  Several simple labellers vote on every document, one
of them by abusive words learnt per language from a sample of labels;
expectation-maximisation estimates how far each can be trusted from how they
agree, which turns the votes into probabilities.  These train a linear scorer on
hashed tokens, which also judges documents on which the labellers are silent.
A document's chance is the larger one of the votes' and the scorer's.
"""

from __future__ import annotations

import itertools
import re
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from eventlake.llm.words import find_words, hash_windows, hash_words, text_bytes, window_starts
from eventlake.runtime import cut_lineage

# Documents per target and class on which the scorer is fitted, about.
TRAINING_DOCUMENTS = 4000
FEATURE_BITS = 18
EM_STEPS = 50
FIT_STEPS = 300
STEP = 0.3
# Squared weights cost this much, as against the loss of all documents: a token in few of them gets a small weight.
PENALTY = 1.0
CACHED_TOKENS = 1_000_000
# Labelled documents from which abusive words are learnt, about.
LEARNING_DOCUMENTS = 20_000
# A learnt word is in this many abusive documents at least, and its odds there are this many times those in others.
MIN_ABUSIVE = 3
MIN_ODDS = 20
# A text with this many different learnt words is called abusive; a single one can be chance.
MIN_LEARNT_WORDS = 2

# A word is repeated if it is among this many before it, or begins a window of so many words that the text has elsewhere, too.
NEAR_WORDS = 4
WINDOW_WORDS = 5
# Texts with a larger share of repeated words are poor.
MAX_REPEATED = 0.3

# English insults, by what they disparage.
INSULTS = {
    "mind": ("clown", "dumb", "fool", "idiot", "imbecile", "moron", "stupid"),
    "worth": ("garbage", "loser", "scum", "trash", "useless", "worthless"),
    "looks": ("creep", "disgusting", "filthy", "gross", "pathetic", "ugly"),
}

# Kinds of bytes in UTF-8 text; characters beyond ASCII count as letters.
_BYTES = np.arange(256)
_IS_LETTER = (_BYTES >= 0x80) | np.isin(_BYTES & 0xDF, np.arange(ord("A"), ord("Z") + 1))
_IS_MARK = np.isin(_BYTES, list(b".,;:?"))
_IS_SEPARATOR = np.isin(_BYTES, list(b" \t\n\v\f\r"))

# Punctuation separates the words that are learnt.
_PLAIN_BYTES = np.where(_IS_LETTER | np.isin(_BYTES, list(b"_0123456789")), _BYTES, ord(" ")).astype(np.uint8)

# Texts that a worker judges at a time; its memory grows with them.
TEXTS_AT_ONCE = 500

_TOKENS = re.compile(r"\w+|[^\w\s]+")


def _word_shares(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per text: its words, and the shares of them that are plain (end in a letter and at most one mark) and short (up to three letters)."""
    data, offsets = text_bytes(texts)
    starts, ends = find_words(data, offsets)
    letter = _IS_LETTER[data]
    final = np.where(_IS_MARK[data[ends - 1]] & (ends - starts > 1), ends - 2, ends - 1)
    # Separators count for nothing, so each sum up to the next word is that of one word.
    letters = np.add.reduceat(letter & (data & 0xC0 != 0x80), starts, dtype=np.int64) if len(starts) else starts
    others = np.add.reduceat(~letter & ~_IS_SEPARATOR[data], starts, dtype=np.int64) if len(starts) else starts
    bounds = np.searchsorted(starts, offsets)
    words = np.diff(bounds)

    def share(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate(([0], np.cumsum(flags)))[bounds]) / np.maximum(words, 1)

    return words, share(letter[final]), share((letters <= 3) & (others == 0))


def repeated_share(texts: pa.Array) -> np.ndarray:
    """Per text: the share of its words that are repeated, close by or as part of a longer passage."""
    words, bounds = hash_words(texts)
    owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
    near = np.zeros(len(words), bool)
    for back in range(1, NEAR_WORDS + 1):
        near[back:] |= (words[back:] == words[:-back]) & (owner[back:] == owner[:-back])
    starts = np.flatnonzero(window_starts(bounds, WINDOW_WORDS))
    # The text's number in the upper half keeps equal windows of different texts apart.
    windows = np.sort(owner[starts].astype(np.uint64) << np.uint64(32) | hash_windows(words, WINDOW_WORDS)[starts] >> np.uint64(32))
    again = (windows[1:][windows[1:] == windows[:-1]] >> np.uint64(32)).astype(np.int64)
    repeated = np.maximum(np.bincount(owner[near], minlength=len(texts)), np.bincount(again, minlength=len(texts)))
    return repeated / np.maximum(np.diff(bounds), 1)


def plain_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All words of some texts without case and punctuation: the number of each one's text, and its hash."""
    data, offsets = text_bytes(pc.utf8_lower(texts))
    plain = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets), pa.py_buffer(_PLAIN_BYTES[data]))
    words = hash_words(plain)
    return np.repeat(np.arange(len(texts)), np.diff(words.bounds)), words.hashes.view(np.int64)


def for_learning(key: Column) -> Column:
    """Whether a document's label may be learnt from; the labels of the other half are left to measure results with."""
    return F.pmod(F.xxhash64(key, F.lit("learning")), F.lit(2)) == 0


def learn_abusive_words(docs: DataFrame, labels: DataFrame, key: str = "doc_id", documents: int = LEARNING_DOCUMENTS) -> dict[str | None, np.ndarray]:
    """Hashes of the words, per language, that are far more common in documents labelled ``toxic`` than in others.

    Learnt from about ``documents`` labels of the half that ``for_learning`` names,
    drawn by a hash of the key.  Equal texts count once.
    """
    known = labels.where(for_learning(F.col(key)) & F.col("toxic").isNotNull()).groupBy(key).agg(F.max("toxic").cast("int").alias("toxic"))
    share = documents / max(known.count(), 1)
    drawn = known.where(F.pmod(F.xxhash64(key, F.lit("words")), F.lit(1_000_000)) < share * 1_000_000)
    texts = docs.select(key, "lang", "text").join(F.broadcast(drawn), key).select("lang", "text", "toxic").distinct()

    def different(texts: pa.Array) -> pa.Array:
        owner, words = plain_words(pc.fill_null(texts, ""))
        bounds = np.searchsorted(owner, np.arange(len(texts) + 1))
        return pa.array([np.unique(words[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)], pa.list_(pa.int64()))

    counts = (F.sum("toxic").alias("abusive"), F.sum(1 - F.col("toxic")).alias("other"))
    sizes = {row.lang: row for row in texts.groupBy("lang").agg(*counts).collect()}
    words = texts.select("lang", "toxic", F.explode(arrow_udf(different, "array<long>")("text")).alias("word"))
    learnt: dict[str | None, list[int]] = {}
    for row in words.groupBy("lang", "word").agg(*counts).where(F.col("abusive") >= MIN_ABUSIVE).toLocalIterator():
        size = sizes[row.lang]
        if (row.abusive + 0.5) * (size.other + 1) > MIN_ODDS * (row.other + 0.5) * (size.abusive + 1):
            learnt.setdefault(row.lang, []).append(row.word)
    return {lang: np.array(found) for lang, found in learnt.items()}


def _learnt_votes(texts: pa.Array, langs: np.ndarray, learnt: dict[str | None, np.ndarray]) -> np.ndarray:
    """1 for texts with several abusive words of their language, 0 for others, -2 where no words of the language are known."""
    votes = np.full(len(texts), -2)
    if not learnt:
        return votes
    owner, words = plain_words(texts)
    known = np.unique(np.concatenate(list(learnt.values())))
    hits = np.flatnonzero(known[np.minimum(np.searchsorted(known, words), len(known) - 1)] == words)
    owner, words = np.unique(np.stack([owner[hits], words[hits]], 1), axis=0).T
    for lang, abusive in learnt.items():
        mine = np.array([x == lang for x in langs], bool)
        votes[mine] = (np.bincount(owner[np.isin(words, abusive)], minlength=len(texts)) >= MIN_LEARNT_WORDS)[mine]
    return votes


def label(texts: pa.Array, langs: pa.Array, learnt: dict[str | None, np.ndarray], repeated: np.ndarray | None = None) -> dict[str, np.ndarray]:
    """Votes of all labellers by target, one row per text: 1 for poor quality or abuse, 0 against it, -1 for no opinion, -2 if the labeller cannot judge the text."""
    texts = pc.fill_null(texts, "")
    words, plain, short = _word_shares(texts)
    chars = np.maximum(pc.utf8_length(texts).to_numpy(zero_copy_only=False), 1)
    symbols = pc.count_substring_regex(texts, r"[#*$%&|<>]").to_numpy(zero_copy_only=False) / chars
    capitals = pc.count_substring_regex(texts, r"\p{Lu}").to_numpy(zero_copy_only=False) / chars
    shouts = pc.count_substring(texts, "!!").to_numpy(zero_copy_only=False) / np.maximum(words, 1)

    def vote(against: np.ndarray, favour: np.ndarray) -> np.ndarray:
        return np.where(against, 1, np.where(favour, 0, -1))

    quality = [
        vote(symbols > 0.02, symbols < 0.005),
        vote(plain < 0.6, plain > 0.8),
        vote((capitals > 0.3) | (shouts > 0.1), capitals < 0.1),
        vote(short < 0.1, short > 0.2),
        vote(words < 10, words > 40),
    ]
    repeated = repeated_share(texts) if repeated is None else repeated
    # A few words over and over say nothing good about the rest of the language.
    quality = [np.where((repeated > MAX_REPEATED) & (votes < 1), -2, votes) for votes in quality]
    quality.append(vote(repeated > MAX_REPEATED, repeated < MAX_REPEATED / 3))
    insults = [rf"\b(?:{'|'.join(terms)})\b" for terms in INSULTS.values()]
    languages = np.array(langs.to_pylist(), object)
    silent = np.where([lang in (None, "en") for lang in languages], 0, -2)
    abuse = [np.where(pc.match_substring_regex(texts, terms, ignore_case=True).to_numpy(zero_copy_only=False), 1, silent) for terms in insults]
    abuse.append(_learnt_votes(texts, languages, learnt))
    return {"quality": np.stack(quality, 1), "abuse": np.stack(abuse, 1)}


def label_probabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Probability of the positive class for each distinct row of votes, which ``counts`` documents share.

    Labellers err independently given the class; having no opinion (-1) counts as a vote
    of its own, a labeller that cannot judge a document (-2) says nothing about it.
    """
    given = votes[:, :, None] == np.array([-1, 0, 1])
    positive = (votes == 1).sum(1) / np.maximum((votes >= 0).sum(1), 1)
    positive = np.clip(positive, 0.05, 0.95)
    for _ in range(EM_STEPS):
        likelihood = []
        for weight in (counts * positive, counts * (1 - positive)):
            rates = np.einsum("r,rlv->lv", weight, given) + 1.0
            chances = rates / rates.sum(1, keepdims=True)
            likelihood.append(np.log(weight.sum() + 1) + np.einsum("rlv,lv->r", given, np.log(chances)))
        positive = 1 / (1 + np.exp(np.clip(likelihood[1] - likelihood[0], -500, 500)))
    return positive


def _pattern_numbers(votes: np.ndarray) -> np.ndarray:
    """A number for each row of votes, below 4 to the power of the number of labellers."""
    return (votes + 2) @ 4 ** np.arange(votes.shape[1])


class _Features(dict):
    """Hashed feature of each token, remembered per worker."""

    def __missing__(self, token: str) -> int:
        if len(self) > CACHED_TOKENS:
            self.clear()
        self[token] = feature = zlib.crc32(token.encode()) >> (32 - FEATURE_BITS)
        return feature


_features = _Features()


def text_features(texts: pa.Array, repeated: np.ndarray) -> list[list[int]]:
    """Distinct hashed features of each text: its words and runs of punctuation, and whether it repeats itself."""
    found = (set(_TOKENS.findall((text or "").lower())) for text in texts.to_pylist())
    return [list({_features[token] for token in (tokens | {"repeated words"} if again else tokens)}) for tokens, again in zip(found, repeated > MAX_REPEATED, strict=True)]


def fit_scorer(features: list[list[int]], labels: np.ndarray) -> np.ndarray:
    """Weights of a logistic scorer, the last one its constant."""
    size = 1 << FEATURE_BITS
    column = np.concatenate([np.asarray(x, np.int64) for x in features])
    row = np.repeat(np.arange(len(features)), [len(x) for x in features])
    weights, squares = np.zeros(size + 1), np.full(size + 1, 1e-8)
    for _ in range(FIT_STEPS):
        scores = np.bincount(row, weights[column], len(features)) + weights[-1]
        error = (1 / (1 + np.exp(-np.clip(scores, -500, 500))) - labels) / len(labels)
        gradient = np.append(np.bincount(column, error[row], size), error.sum()) + PENALTY / len(labels) * weights
        squares += gradient**2
        weights -= STEP * gradient / np.sqrt(squares)
    return weights


def score_documents(docs: DataFrame, labels: DataFrame | None = None, training_documents: int = TRAINING_DOCUMENTS, key: str = "doc_id") -> DataFrame:
    """Per document: the chance of poor ``quality`` and of ``abuse``, and whether it is ``kept`` (both below a half).

    The labellers vote on all documents, and only counts of equal votes reach the
    driver.  The scorer is fitted on about ``training_documents`` of either class,
    drawn by a hash of the key.  Without ``labels`` (the key and ``toxic``, 0 or 1)
    only English insults are known.  A null text is judged like an empty one, repeated
    rows alike; a target on which all documents agree rejects nothing.
    """
    spark = docs.sparkSession
    learnt = learn_abusive_words(docs, labels, key) if labels is not None else {}

    def judge(texts: pa.Array, langs: pa.Array) -> pa.Array:
        repeated = repeated_share(texts)
        votes = label(texts, langs, learnt, repeated)
        lists = [*(list(rows.astype(np.int32)) for rows in votes.values()), text_features(texts, repeated)]
        return pa.StructArray.from_arrays([pa.array(rows, pa.list_(pa.int32())) for rows in lists], names=[*votes, "features"])

    def judge_all(texts: pa.Array, langs: pa.Array) -> pa.Array:
        slices = [judge(texts[at : at + TEXTS_AT_ONCE], langs[at : at + TEXTS_AT_ONCE]) for at in range(0, max(len(texts), 1), TEXTS_AT_ONCE)]
        return pa.concat_arrays(slices)

    # Votes and features are all that is needed of a text; they are made once.
    found = arrow_udf(judge_all, "struct<quality:array<int>,abuse:array<int>,features:array<int>>")("text", "lang")
    voted = cut_lineage(spark, docs.select(F.col(key).alias("key"), found.alias("found")).select("key", "found.*"), "weak-votes")
    scorers, voted_chances = [], {}
    for target in ("quality", "abuse"):
        patterns = voted.groupBy(target).count().orderBy(target).collect()  # at most 3 per labeller, to the power of their number
        counts = np.array([row["count"] for row in patterns], float)
        chances = label_probabilities(np.array([row[target] for row in patterns]).reshape(len(patterns), -1), counts) if patterns else np.zeros(0)
        sizes = {side: max(counts[(chances > 0.5) == side].sum(), 1) for side in (True, False)}
        if not len(patterns) or len(set((chances > 0.5).tolist())) < 2:
            scorers.append(np.append(np.zeros(1 << FEATURE_BITS), -10.0))
            continue
        voted_chances[target] = np.zeros(4 ** len(patterns[0][target]))
        voted_chances[target][_pattern_numbers(np.array([row[target] for row in patterns]))] = chances
        rows = [(row[target], float(chance), min(1.0, float(training_documents / sizes[bool(chance > 0.5)]))) for row, chance in zip(patterns, chances, strict=True)]
        targets = spark.createDataFrame(rows, f"{target} array<int>, chance double, share double")
        drawn = voted.join(F.broadcast(targets), target).where(F.pmod(F.xxhash64("key", F.lit(target)), F.lit(1_000_000)) < F.col("share") * 1_000_000)
        sample = drawn.select("chance", "features").toArrow()
        scorers.append(fit_scorer(sample["features"].to_pylist(), sample["chance"].to_numpy()))
    weights = spark.sparkContext.broadcast(np.stack(scorers, 1).astype(np.float32))

    def score(features: pa.Array, quality: pa.Array, abuse: pa.Array) -> pa.Array:
        table = weights.value
        bounds, columns = features.offsets.to_numpy(), features.values.to_numpy()
        sums = np.array([table[columns[a:b]].sum(0) for a, b in itertools.pairwise(bounds.tolist())]).reshape(-1, 2) + table[-1]
        chances = 1 / (1 + np.exp(-np.clip(sums.astype(float), -500, 500)))
        for i, (target, votes) in enumerate((("quality", quality), ("abuse", abuse))):
            if target in voted_chances and len(votes):
                rows = votes.flatten().to_numpy().reshape(len(votes), -1)
                chances[:, i] = np.maximum(chances[:, i], voted_chances[target][_pattern_numbers(rows)])
        return pa.StructArray.from_arrays([pa.array(chances[:, 0]), pa.array(chances[:, 1])], names=["quality", "abuse"])

    scored = voted.select(F.col("key").alias(key), arrow_udf(score, "struct<quality:double,abuse:double>")("features", "quality", "abuse").alias("score"))
    return scored.select(key, "score.*").withColumn("kept", (F.col("quality") < 0.5) & (F.col("abuse") < 0.5))
