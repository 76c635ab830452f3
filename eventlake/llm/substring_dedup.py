"""Remove passages that occur more than once anywhere in a corpus, and keep the rest of each text.

Method: fixed-block anchors.  Texts are indexed by non-overlapping blocks of
words, and every rolling window of the same size probes this index.  A repeated
passage of ``2 * block - 1`` words holds a whole block, wherever it begins, so
only windows around a hit can be part of one.  These hits are then extended: the
long windows that contain them are compared in turn, and neighbouring repeats
join into maximal ones.

Both comparisons move hashes only, packed by range.  Documents are dealt into
chunks of bounded size, and a chunk sends each distinct hash once, however often
a passage occurs in it, so that no common passage gathers in one place.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.llm.words import Words, hash_windows, hash_words, window_starts

PASSAGE_WORDS = 35
# Characters of a chunk's texts on average; there are as many hash ranges as chunks.
CHUNK_CHARS = 8_000_000

# The index is a filter, for which 46 bits of a hash and two flags in six bytes do.
_IS_BLOCK, _IS_REPEATED = np.uint64(1), np.uint64(2)
_KEY_BYTES = 6


def _windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The words at which windows of ``size`` words start, and the windows' hashes."""
    hashes = hash_windows(words.hashes, size)
    starts = np.flatnonzero(window_starts(words.bounds, size)[: len(hashes)])
    return starts, hashes[starts]


def _any_within(flags: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """For each start: whether one of the ``length`` flags from there on is set."""
    sums = np.concatenate(([0], np.cumsum(flags)))
    return sums[np.minimum(starts + length, len(flags))] > sums[starts]


def _by_range(chunk: int, keys: np.ndarray, bits: int, ranges: int, width: int) -> pa.Table:
    """Ascending keys of ``bits`` bits, cut into one row for each range of them."""
    number = ((keys >> np.uint64(bits - 32)) * np.uint64(ranges)) >> np.uint64(32)
    used, starts = np.unique(number, return_index=True)
    raw = keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width]
    packed = [raw[a:b].tobytes() for a, b in itertools.pairwise([*starts, len(keys)])]
    return pa.table({"chunk": pa.array([chunk] * len(used), pa.int64()), "part": pa.array(used.astype(np.int64)), "keys": pa.array(packed, pa.binary())})


def _unpack(packed: pa.ChunkedArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """All keys of some packed rows, and where each row's begin."""
    rows = packed.to_pylist()
    out = np.zeros((sum(map(len, rows)) // width, 8), np.uint8)
    out[:, :width] = np.frombuffer(b"".join(rows), np.uint8).reshape(-1, width)
    return out.view("<u8").ravel(), np.cumsum([0, *(len(row) // width for row in rows)])


def _anchors(words: Words, block: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rolling windows of a chunk: their starts, the distinct index keys, and each window's key among them.

    A key is flagged if one of its windows is a reference block (begins at a multiple of the block size) or if it occurs twice.
    """
    starts, hashes = _windows(words, block)
    keys, which, counts = np.unique(hashes >> np.uint64(18), return_inverse=True, return_counts=True)
    place = starts - words.bounds[np.searchsorted(words.bounds, starts, "right") - 1]
    is_block = np.zeros(len(keys), bool)
    is_block[which[place % block == 0]] = True
    return starts, keys << np.uint64(2) | is_block * _IS_BLOCK | (counts > 1) * _IS_REPEATED, which


def _hits(table: pa.Table) -> pa.Table:
    """Of one range of index keys: for each chunk's keys, a bit that says whether a reference block occurs elsewhere, too."""
    keys, bounds = _unpack(table["keys"], _KEY_BYTES)
    _, which = np.unique(keys >> np.uint64(2), return_inverse=True)
    times = np.bincount(which, 1 + (keys & _IS_REPEATED > 0))
    hit = ((times > 1) & (np.bincount(which, keys & _IS_BLOCK) > 0))[which]
    answers = [np.packbits(hit[a:b]).tobytes() for a, b in itertools.pairwise(bounds)]
    sizes = pa.array(np.diff(bounds))
    return pa.table({"chunk": table["chunk"], "part": table["part"], "size": sizes, "hit": pa.array(answers, pa.binary())})


def _repeats(table: pa.Table) -> pa.Table:
    """Of one range of passage hashes: those that occur twice, for each chunk that has them."""
    keys, bounds = _unpack(table["keys"], 8)
    _, which = np.unique(keys >> np.uint64(1), return_inverse=True)
    repeated = (np.bincount(which, 1 + (keys & np.uint64(1))) > 1)[which]
    answers = [keys[a:b][repeated[a:b]].tobytes() for a, b in itertools.pairwise(bounds)]
    return pa.table({"chunk": table["chunk"], "keys": pa.array(answers, pa.binary())})


def remove_repeated_passages(docs: DataFrame, passage_words: int = PASSAGE_WORDS, chunk_chars: int = CHUNK_CHARS, key: str = "doc_id") -> DataFrame:
    """Per document: ``n_words``, ``n_removed``, and as ``text`` the words that stay, joined by one space.

    A word goes if a run of ``passage_words`` words around it occurs anywhere else:
    in another document, a repeated row, or elsewhere in the same text.  All of its
    occurrences go, as judged on the texts given.  A null, empty or short text has
    no passage and loses nothing.  Passages are told apart by 63-bit hashes.
    """
    block = (passage_words + 1) // 2
    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    chunks = chars // chunk_chars + 1
    kind = docs.schema[key].dataType.simpleString()
    dealt = docs.select(F.pmod(F.xxhash64(key), F.lit(chunks)).alias("chunk"), F.col(key).alias("key"), F.col("text"))
    packed = "chunk long, part long, keys binary"

    def hashed(table: pa.Table) -> Words:
        return hash_words(table["text"].combine_chunks())

    def probe(table: pa.Table) -> pa.Table:
        return _by_range(table["chunk"][0].as_py(), _anchors(hashed(table), block)[1], 48, chunks, _KEY_BYTES)

    def extend(table: pa.Table, answers: pa.Table) -> pa.Table:
        words = hashed(table)
        anchors, _, which = _anchors(words, block)
        answers = answers.sort_by("part")
        bits = [np.unpackbits(np.frombuffer(hit, np.uint8), count=size) for hit, size in zip(answers["hit"].to_pylist(), answers["size"].to_pylist(), strict=True)]
        hit = np.zeros(len(words.hashes), bool)
        if bits:
            hit[anchors] = np.concatenate(bits)[which]
        starts, hashes = _windows(words, passage_words)
        around = _any_within(hit, starts, passage_words - block + 1)
        keys, counts = np.unique(hashes[around] >> np.uint64(1), return_counts=True)
        return _by_range(table["chunk"][0].as_py(), keys << np.uint64(1) | (counts > 1), 64, chunks, 8)

    def remove(table: pa.Table, answers: pa.Table) -> pa.Table:
        words = hashed(table)
        starts, hashes = _windows(words, passage_words)
        repeated, _ = _unpack(answers["keys"], 8)
        first = starts[np.isin(hashes >> np.uint64(1), repeated >> np.uint64(1))]
        edges = np.zeros(len(words.hashes) + 1, np.int64)
        edges[first] += 1
        edges[first + passage_words] -= 1
        stays = np.cumsum(edges)[:-1] == 0
        removed = np.concatenate(([0], np.cumsum(~stays)))[words.bounds]
        texts = []
        for row, text in enumerate(table["text"]):
            own = (text.as_py() or "").encode().split()
            if removed[row + 1] > removed[row]:
                own = itertools.compress(own, stays[words.bounds[row] : words.bounds[row + 1]])
            texts.append(b" ".join(own).decode())
        return pa.table({"key": table["key"], "n_words": np.diff(words.bounds), "n_removed": np.diff(removed), "text": pa.array(texts, pa.string())})

    by_chunk = dealt.groupBy("chunk")
    index = by_chunk.applyInArrow(probe, packed).groupBy("part")
    hits = index.applyInArrow(_hits, "chunk long, part long, size long, hit binary").groupBy("chunk")
    passages = by_chunk.cogroup(hits).applyInArrow(extend, packed).groupBy("part")
    repeats = passages.applyInArrow(_repeats, "chunk long, keys binary").groupBy("chunk")
    return by_chunk.cogroup(repeats).applyInArrow(remove, f"key {kind}, n_words long, n_removed long, text string").withColumnRenamed("key", key)
