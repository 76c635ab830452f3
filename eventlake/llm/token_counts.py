"""Count the tokens that a unigram tokenizer would make of each text, without making them.

Method: count-only Viterbi.  An Aho-Corasick automaton lists the vocabulary
pieces that end at each character of a word, and dynamic programming keeps only
the best score and its number of pieces.  Ties follow the public unigram
implementations: of equally good paths, the one whose last piece is longest stays.
"""

from __future__ import annotations

import functools
import math
import os
import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from eventlake.llm.words import SEPARATORS

# Below the worst piece's score by this much: a character that no piece covers.
UNKNOWN_PENALTY = 10.0
WORD_START = "▁"
VOCABULARY_FILE = "piece_bpe_32k.model"
# Counted words that a worker keeps before it starts afresh.
_CACHE_WORDS = 1_000_000


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary in a folder of tokenizers, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def load_vocabulary(path: str) -> list[tuple[str, float]]:
    """Pieces of a SentencePiece file with unigram scores.

    A file of merge ranks has no probabilities; there, Zipf's law gives them from the rank.
    """
    model = SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i) for i in range(len(model))]
    scores = [model.get_score(i) for i in range(len(model))]
    if any(score != int(score) for score in scores):
        return list(zip(pieces, scores, strict=True))
    return [(piece, -math.log(2 - score)) for piece, score in zip(pieces, scores, strict=True)]


class PieceCounter:
    """Pieces and characters without a piece, per word."""

    def __init__(self, vocabulary: list[tuple[str, float]]):
        self.automaton = ahocorasick.Automaton()
        for piece, score in vocabulary:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min(score for _, score in vocabulary) - UNKNOWN_PENALTY
        self.known: dict[str, tuple[int, int]] = {}

    def count(self, word: str) -> tuple[int, int]:
        """Tokens of one word, bytes standing for characters without a piece, and the number of such characters."""
        text = WORD_START + word
        best = [0.0] + [-math.inf] * len(text)
        tokens, unknown = [0] * (len(text) + 1), [0] * (len(text) + 1)
        matches = self.automaton.iter(text)
        match = next(matches, None)
        for end in range(1, len(text) + 1):
            single = False
            while match and match[0] + 1 == end:
                length, score = match[1]
                single |= length == 1
                start = end - length
                if best[start] + score > best[end]:
                    best[end], tokens[end], unknown[end] = best[start] + score, tokens[start] + 1, unknown[start]
                match = next(matches, None)
            if not single and best[end - 1] + self.unknown > best[end]:
                best[end] = best[end - 1] + self.unknown
                tokens[end] = tokens[end - 1] + len(text[end - 1].encode())
                unknown[end] = unknown[end - 1] + 1
        return tokens[-1], unknown[-1]

    def totals(self, text: str) -> tuple[int, int, int]:
        """Words, tokens and characters without a piece of one text."""
        words = [word for word in re.split(SEPARATORS, text) if word]
        if len(self.known) > _CACHE_WORDS:
            self.known = {}
        for word in set(words).difference(self.known):
            self.known[word] = self.count(word)
        found = [self.known[word] for word in words]
        return len(words), sum(x[0] for x in found), sum(x[1] for x in found)


@functools.lru_cache(maxsize=2)
def _counter(path: str) -> PieceCounter:
    """One counter per Python worker."""
    return PieceCounter(load_vocabulary(path))


def count_tokens(docs: DataFrame, vocabulary: str, key: str = "doc_id") -> DataFrame:
    """Per document: its words, its tokens, and its characters that no piece covers.

    ``vocabulary`` is the path of a SentencePiece file that every executor can
    read.  Words are tokenised one by one, each with a word-start mark; characters
    without a piece count as one token per UTF-8 byte.  A null or empty text has
    none of them.  Each row is counted by itself, without a shuffle.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(vocabulary)
        for batch in batches:
            totals = [counter.totals(text or "") for text in batch.column(1).to_pylist()]
            counts = [pa.array([x[i] for x in totals], pa.int64()) for i in range(3)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *counts], names=["key", "n_words", "n_tokens", "n_unknown"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("key"), F.col("text")).mapInArrow(count, f"key {kind}, n_words long, n_tokens long, n_unknown long").withColumnRenamed("key", key)
