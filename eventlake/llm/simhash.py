"""Group near-duplicate documents by the Hamming distance of their SimHash fingerprints.

Method: tiled exact comparison.  Fingerprints are dealt into tiles by the
population counts of their four 16-bit quarters.  Each differing bit changes one
of these counts by one, so tiles whose counts differ by more than the radius are
never compared; the others are, all against all, with exclusive-or and bit counts.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from eventlake.llm.components import connected_components
from eventlake.runtime import cut_lineage

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
# Fingerprints compared with each other at a time; a larger tile is split.
TILE_ROWS = 2048

_QUARTERS = 4
# Entry v has the eight bits of v in eight bytes, so that one addition counts eight bits.
_SPREAD = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").view(np.uint64).ravel()


def shingle_hashes(text: str | None, size: int) -> list[int]:
    """XXH64 of every run of ``size`` words of the lower-cased text; of all its words if there are fewer."""
    words = (text or "").encode().lower().split()  # bytes: only A to Z change
    if len(words) <= size:
        return [xxhash.xxh64_intdigest(b" ".join(words), HASH_SEED)] if words else []
    joined = b" ".join(words)
    ends = list(itertools.accumulate(len(word) + 1 for word in words))
    digest = xxhash.xxh64_intdigest
    return [digest(joined[start : end - 1], HASH_SEED) for start, end in zip([0, *ends], ends[size - 1 :], strict=False)]


def fingerprints(texts: list[str | None], size: int) -> np.ndarray:
    """64-bit SimHash fingerprints: a bit is set if more than half of the shingle hashes have it; 0 without words."""
    out = np.zeros((len(texts), 64), bool)
    for row, text in enumerate(texts):
        if hashes := shingle_hashes(text, size):
            spread = _SPREAD[np.array(hashes, np.uint64).view(np.uint8).reshape(-1, 8)]
            sums = np.add.reduceat(spread, np.arange(0, len(hashes), 255), axis=0)  # a byte counts to 255
            out[row] = 2 * sums.view(np.uint8).sum(axis=0, dtype=np.int64) > len(hashes)
    return np.packbits(out, axis=1, bitorder="little").view(np.uint64).ravel()


def _forest(a: np.ndarray, b: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Edges that connect the same nodes (below ``size``) as the given ones, at most one per node."""
    label = np.arange(size)
    while True:
        before = label.copy()
        low = np.minimum(label[a], label[b])
        np.minimum.at(label, a, low)
        np.minimum.at(label, b, low)
        label = label[label]
        if (label == before).all():
            nodes = np.flatnonzero(label != np.arange(size))
            return nodes, label[nodes]


def _links(left: np.ndarray, right: np.ndarray | None, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints within ``radius`` bits of each other, between two tiles or within one, as a spanning forest."""
    other = left if right is None else right
    a, b = np.nonzero(np.bitwise_count(left[:, None] ^ other[None, :]) <= radius)
    if right is None:
        a, b, nodes = a[a < b], b[a < b], left
    else:
        b, nodes = b + len(left), np.concatenate((left, right))
    a, b = _forest(a, b, len(nodes)) if len(a) else (a, b)
    return nodes[a], nodes[b]


def link_fingerprints(prints: DataFrame, radius: int) -> DataFrame:
    """Edges ``a``, ``b`` that connect all distinct values of ``fingerprint`` within ``radius`` bits of each other."""
    spark = prints.sparkSession
    counts = [F.bit_count(F.shiftrightunsigned("fingerprint", 16 * i).bitwiseAND(0xFFFF)) for i in range(_QUARTERS)]
    tiled = prints.select("fingerprint").distinct().withColumn("tile", F.array(*counts))
    sizes = tiled.groupBy("tile").agg(F.ceil(F.count("*") / TILE_ROWS).alias("parts"))
    part = F.pmod(F.xxhash64("fingerprint"), F.col("parts"))
    tiles = tiled.join(sizes, "tile").groupBy("tile", part.alias("part")).agg(F.collect_list("fingerprint").alias("prints"))
    tiles = cut_lineage(spark, tiles, "simhash-tiles")

    # Of two tiles, the one with the smaller counts looks for the other; a tile also meets its own parts.
    steps = [s for s in itertools.product(range(-radius, radius + 1), repeat=_QUARTERS) if sum(map(abs, s)) <= radius and s >= (0,) * _QUARTERS]
    step = F.explode(F.array(*(F.array(*map(F.lit, s)) for s in steps)))
    seekers = tiles.select(F.col("tile").alias("own"), F.col("part").alias("own_part"), F.col("prints").alias("own_prints"), step.alias("step"))
    seekers = seekers.withColumn("tile", F.zip_with("own", "step", lambda count, change: count + change)).drop("step")
    same = F.col("own") == F.col("tile")
    pairs = seekers.join(tiles, "tile").where(~same | (F.col("own_part") <= F.col("part")))
    pairs = pairs.select("own_prints", F.when(~same | (F.col("own_part") < F.col("part")), F.col("prints")).alias("prints"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for own, other in zip(batch.column(0), batch.column(1), strict=True):
                left = own.values.to_numpy().view(np.uint64)
                found.append(_links(left, other.values.to_numpy().view(np.uint64) if other.is_valid else None, radius))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([x[i] for x in found]).view(np.int64)) for i in (0, 1)], names=["a", "b"])

    return pairs.mapInArrow(compare, "a long, b long")


def group_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = MAX_DISTANCE, key: str = "doc_id") -> DataFrame:
    """Per document: its ``fingerprint`` (a long) and ``component_id``, the smallest key that a chain of links reaches.

    Fingerprints link at ``radius`` or fewer differing bits.  Null and empty texts
    have fingerprint 0 and link like any other; repeated rows stay.  Only distinct
    fingerprints are compared, so exact copies cost nothing.
    """
    spark = docs.sparkSession
    as_prints = arrow_udf(lambda texts: pa.array(fingerprints(texts.to_pylist(), shingle_words).view(np.int64)), "long")
    prints = cut_lineage(spark, docs.select(F.col(key).alias("key"), as_prints(F.col("text")).alias("fingerprint")), "simhash-prints")
    groups = connected_components(link_fingerprints(prints, radius)).withColumnRenamed("node", "fingerprint")
    least = prints.groupBy("fingerprint").agg(F.min("key").alias("least"))
    grouped = least.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    first = grouped.groupBy("component").agg(F.min("least").alias("component_id"))
    found = grouped.select("fingerprint", "component").join(first, "component")
    return prints.join(found, "fingerprint").select(F.col("key").alias(key), "fingerprint", "component_id")
