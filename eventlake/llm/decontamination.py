"""Find documents that contain benchmark texts, even with their parts in another order.

Method: greedy string tiling.  Documents and benchmark items that share a run of
five words are paired; then the longest run of words that both have is marked as
a tile, again and again, with hashes of rolling windows to find it (running
Karp-Rabin).  The share of an item's words under tiles decides.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.llm.words import hash_windows, hash_words, window_starts
from eventlake.runtime import cut_lineage

TILE_WORDS = 5
MIN_COVERAGE = 0.5

# Seeds set bits in a filter of fixed size, sent to every task; it only spares rows that would find no partner.
_FILTER_BITS = 23
_MARKED_HERE, _MARKED_THERE = np.uint64(0), np.uint64(1)


def _plain_words(text: Column) -> Column:
    """Lower-case letters and digits of a text, with one space for anything else."""
    return F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")


def _longest_tile(here: np.ndarray, there: np.ndarray, least: int) -> tuple[int, int, int] | None:
    """Start in both and length of the longest run of words that two texts share; None below ``least`` words."""
    found, low, high = None, least, min(len(here), len(there))
    while low <= high:
        size = low if found is None else (low + high + 1) // 2
        _, a, b = np.intersect1d(hash_windows(here, size), hash_windows(there, size), return_indices=True)
        if len(a):
            found, low = (int(a[0]), int(b[0]), size), size + 1
        elif found is None:
            return None
        else:
            high = size - 1
    return found


@functools.lru_cache(maxsize=4096)
def tile(document: bytes, item: bytes, least: int = TILE_WORDS) -> tuple[int, int]:
    """Words of the item that greedy tiles cover, and the number of tiles; both texts are given as word hashes."""
    here, there = np.frombuffer(document, np.uint64).copy(), np.frombuffer(item, np.uint64).copy()
    covered = tiles = 0
    while found := _longest_tile(here, there, least):
        a, b, size = found
        here[a : a + size], there[b : b + size] = _MARKED_HERE, _MARKED_THERE  # marked words match nothing
        covered, tiles = covered + size, tiles + 1
    return covered, tiles


def _seed_filter(seeds: DataFrame) -> np.ndarray:
    """A bit for each value of the leading bits of the seeds; at most 2 ** 17 numbers reach the driver."""
    slot = F.shiftrightunsigned("seed", 64 - _FILTER_BITS)
    words = seeds.groupBy(F.shiftright(slot, 6).alias("word")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(seed, {64 - _FILTER_BITS}) & 63 AS int))")).alias("bits"))
    out = np.zeros(1 << (_FILTER_BITS - 6), np.int64)
    for row in words.toLocalIterator():
        out[row["word"]] = row["bits"]
    return np.unpackbits(out.view(np.uint8), bitorder="little").astype(bool)


def find_benchmark_texts(docs: DataFrame, benchmark: DataFrame, min_coverage: float = MIN_COVERAGE, key: str = "doc_id", item_key: str = "item_id") -> DataFrame:
    """One row per document and benchmark item found in it: the ``coverage`` of the item's words, and the number of tiles.

    Words are compared without case and punctuation.  A null or empty text, and an
    item of fewer than five words, match nothing.  Repeated rows are found one by one.
    """
    spark = docs.sparkSession

    def item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = hash_words(batch.column(1))
            own = [words.hashes[a:b] for a, b in zip(words.bounds[:-1], words.bounds[1:], strict=True)]
            seeds = [np.unique(hash_windows(x, TILE_WORDS)).view(np.int64) for x in own]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([x.tobytes() for x in own], pa.binary()), pa.array(seeds, pa.list_(pa.int64()))], names=["item", "item_words", "seeds"])

    item_kind = benchmark.schema[item_key].dataType.simpleString()
    # Items may lack an id or share one: a number tells them apart.  Repeated rows count once.
    items = benchmark.dropDuplicates([item_key, "text"]).select(F.col(item_key), _plain_words(F.col("text")))
    items = items.mapInArrow(item_words, f"item {item_kind}, item_words binary, seeds array<long>").withColumn("number", F.monotonically_increasing_id())
    items = cut_lineage(spark, items, "benchmark-words")
    seeds = items.select("number", F.explode("seeds").alias("seed"))
    known = spark.sparkContext.broadcast(_seed_filter(seeds))

    def shared_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Documents with possible seeds: these seeds, and the words under them with a mark between separate runs."""
        made = TaskContext.get().partitionId() << 40
        for whole in batches:
            for at in range(0, len(whole), 1000):
                batch = whole.slice(at, 1000)
                words = hash_words(batch.column(1))
                windows = hash_windows(words.hashes, TILE_WORDS)
                hit = known.value[windows >> np.uint64(64 - _FILTER_BITS)] & window_starts(words.bounds, TILE_WORDS)[: len(windows)]
                starts = np.flatnonzero(hit)
                rows, keys, runs, found = [], [], [], []
                for row in np.unique(np.searchsorted(words.bounds, starts, "right") - 1).tolist():
                    own = starts[np.searchsorted(starts, words.bounds[row]) : np.searchsorted(starts, words.bounds[row + 1])]
                    under = np.unique(own[:, None] + np.arange(TILE_WORDS))
                    breaks = np.flatnonzero(np.diff(under) > 1) + 1
                    rows.append(made := made + 1)
                    keys.append(row)
                    runs.append(np.insert(words.hashes[under], breaks, _MARKED_HERE).tobytes())
                    found.append(np.unique(windows[own]).view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(rows, pa.int64()), batch.column(0).take(pa.array(keys, pa.int64())), pa.array(runs, pa.binary()), pa.array(found, pa.list_(pa.int64()))],
                    names=["row", "key", "words", "seeds"],
                )

    kind = docs.schema[key].dataType.simpleString()
    texts = docs.select(F.col(key).alias("key"), _plain_words(F.col("text")))
    shared = cut_lineage(spark, texts.mapInArrow(shared_words, f"row long, key {kind}, words binary, seeds array<long>"), "benchmark-seeds")
    pairs = shared.select("row", F.explode("seeds").alias("seed")).join(seeds, "seed").select("row", "number").distinct()

    def cover(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tiles = [tile(a.as_py(), b.as_py()) for a, b in zip(batch.column(2), batch.column(3), strict=True)]
            coverage = [covered / (len(item.as_py()) // 8) for (covered, _), item in zip(tiles, batch.column(3), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(coverage, pa.float64()), pa.array([x for _, x in tiles], pa.int64())], names=["key", "item", "coverage", "n_tiles"])

    both = pairs.join(shared.select("row", "key", "words"), "row").join(items.select("number", "item", "item_words"), "number")
    tiled = both.select("key", "item", "words", "item_words").mapInArrow(cover, f"key {kind}, item {item_kind}, coverage double, n_tiles long")
    return tiled.where(F.col("coverage") >= min_coverage).withColumnsRenamed({"key": key, "item": item_key})
