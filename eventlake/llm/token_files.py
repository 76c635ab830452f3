"""Write a corpus as compressed files of token ids, in key order, and read any document back.

Method: Re-Pair grammar compression.  Within a block of documents, frequent
pairs of neighbouring ids are replaced by a new symbol, again and again.  A
block stores the rules, the number of ids that each expands to, and where each
document's symbols begin, so one document is decoded without the others.

Blocks are rows of Parquet files: Spark writes, commits and reads them on any
file system, and a lost task is simply run again.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlake.llm.token_ids import encoder, text_slices

BLOCK_TOKENS = 1 << 20
# A pair gets a rule when it occurs this often in a block; a rule costs about three symbols.
MIN_PAIR_COUNT = 8
# Rounds of replacement at most; later ones save very little.
MAX_ROUNDS = 6

_LITTLE = np.dtype("<u4")


def _rank_pairs(keys: np.ndarray, inside: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs that occur at least ``least`` times, most frequent first, and each position's pair among them (their number if none)."""
    # A hashed count, small enough for the processor's cache, leaves out most rare pairs before the exact one.
    slots = ((keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(46)).astype(np.int64)
    at = np.flatnonzero(inside & (np.bincount(slots) >= least)[slots])
    coded = pa.array(keys[at]).dictionary_encode()
    pairs, which = coded.dictionary.to_numpy(), coded.indices.to_numpy()
    counts = np.bincount(which, minlength=len(pairs))
    frequent = np.flatnonzero(counts >= least)
    order = frequent[np.lexsort((pairs[frequent], -counts[frequent]))]
    rank_of = np.full(len(pairs), len(order))
    rank_of[order] = np.arange(len(order))
    rank = np.full(len(keys), len(order))
    rank[at] = rank_of[which]
    return pairs[order], rank


def compress(ids: np.ndarray, bounds: np.ndarray, first_symbol: int, least: int = MIN_PAIR_COUNT, rounds: int = MAX_ROUNDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Symbols, the documents' bounds in them, and the rules: row i holds the two symbols that ``first_symbol + i`` stands for.

    In each round the occurrences of all frequent pairs compete: where two overlap, the more frequent pair is replaced.
    """
    symbols, rules = ids.astype(np.uint32), [np.zeros((0, 2), np.uint32)]
    next_symbol = first_symbol
    for _ in range(rounds):
        if len(symbols) < 2:
            break
        keys = symbols[:-1].astype(np.uint64) << np.uint64(32) | symbols[1:]
        inside = np.ones(len(keys), bool)  # no pair crosses from one document to the next
        inside[bounds[1:-1] - 1] = False
        pairs, rank = _rank_pairs(keys, inside, least)
        if not len(pairs):
            break
        padded = np.concatenate(([len(pairs)], rank, [len(pairs)]))
        chosen = (rank < len(pairs)) & (rank < padded[:-2]) & (rank <= padded[2:])
        where = np.flatnonzero(chosen)
        taken = rank[where]
        used = np.bincount(taken, minlength=len(pairs)) > 0
        if not used.any():
            break
        made, number = pairs[used], (np.cumsum(used) - 1)[taken]
        rules.append(np.stack([made >> np.uint64(32), made & np.uint64(0xFFFFFFFF)], 1).astype(np.uint32))
        symbols[where] = next_symbol + number
        next_symbol += len(made)
        keep = np.ones(len(symbols), bool)
        keep[where + 1] = False
        bounds = np.concatenate(([0], np.cumsum(keep)))[bounds]
        symbols = symbols[keep]
    return symbols, bounds, np.concatenate(rules)


def rule_lengths(rules: np.ndarray, first_symbol: int) -> np.ndarray:
    """Ids that each rule expands to; a rule only uses symbols made before it."""
    inner = np.where(rules < first_symbol, 0, rules.astype(np.int64) - first_symbol + 1)
    lengths, before = np.ones(len(rules) + 1, np.uint32), None
    while before is None or (lengths != before).any():  # once for every level of rules within rules
        before = lengths.copy()
        lengths[1:] = before[inner].sum(1)
    return lengths[1:]


def _expand_few(symbols: np.ndarray, rules: np.ndarray, first_symbol: int) -> np.ndarray:
    while (rule := symbols >= first_symbol).any():
        width = 1 + rule.astype(np.int64)
        start = np.cumsum(width) - width
        out = np.empty(int(width.sum()), np.uint32)
        out[start[~rule]] = symbols[~rule]
        pair = rules[symbols[rule] - first_symbol]
        out[start[rule]], out[start[rule] + 1] = pair[:, 0], pair[:, 1]
        symbols = out
    return symbols


def expand(symbols: np.ndarray, rules: np.ndarray, first_symbol: int) -> np.ndarray:
    """The ids that symbols stand for."""
    if len(symbols) < 4 * len(rules) or not len(rules):
        return _expand_few(symbols, rules, first_symbol)
    # Every rule is expanded once, then copied to wherever it is used.
    ids = np.concatenate((np.arange(first_symbol, dtype=np.uint32), _expand_few(rules.ravel(), rules, first_symbol)))
    ends = np.cumsum(np.concatenate(([0], np.ones(first_symbol, np.int64), rule_lengths(rules, first_symbol))))
    known = pa.Array.from_buffers(pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(4 * ends), pa.py_buffer(ids)])
    return np.frombuffer(known.take(pa.array(symbols)).buffers()[2], np.uint32)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, key: str = "doc_id", block_tokens: int = BLOCK_TOKENS) -> None:
    """Encode every whole text, end it with ``end_id`` and write all ids to ``path`` in ascending key order.

    A null or empty text is its end id alone; null keys come first and rows with
    equal keys follow each other.  A block ends with the document that fills it,
    so one of any length fits.  An empty table gives files without blocks.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(tokenizer)
        first_symbol = max(coder.tokenizer.get_vocab_size(), end_id + 1)
        shard = TaskContext.get().partitionId()
        keys: list = []
        texts: list[np.ndarray] = []
        done = held = 0

        def block() -> pa.RecordBatch:
            ids, bounds = np.concatenate(texts), np.cumsum([0, *map(len, texts)])
            symbols, begins, rules = compress(ids, bounds, first_symbol)
            row = {
                "shard": shard,
                "start": done,
                "n_tokens": len(ids),
                "first_symbol": first_symbol,
                "keys": keys,
                "begins": begins.astype(np.int64).tolist(),
                "rules": rules.astype(_LITTLE).tobytes(),
                "rule_lengths": rule_lengths(rules, first_symbol).astype(_LITTLE).tobytes(),
                "symbols": symbols.astype(_LITTLE).tobytes(),
            }
            return pa.RecordBatch.from_pylist([row], schema=arrow)

        arrow = None
        for batch in batches:
            arrow = arrow or pa.schema([
                ("shard", pa.int32()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("first_symbol", pa.int64()),
                ("keys", pa.list_(batch.schema.field(0).type)), ("begins", pa.list_(pa.int64())),
                ("rules", pa.binary()), ("rule_lengths", pa.binary()), ("symbols", pa.binary()),
            ])
            for part in text_slices(batch, 1):
                ids, bounds = coder.encode(part.column(1), end_id)
                for name, text in zip(part.column(0).to_pylist(), np.split(ids, bounds[1:-1]), strict=True):
                    keys.append(name)
                    texts.append(text)
                    held += len(text)
                    if held >= block_tokens:
                        yield block()
                        keys, texts, done, held = [], [], done + held, 0
        if keys:
            yield block()

    kind = docs.schema[key].dataType.simpleString()
    ordered = docs.select(F.col(key).alias("key"), F.col("text")).repartitionByRange("key").sortWithinPartitions("key")
    ordered.mapInArrow(
        write,
        f"shard int, start long, n_tokens long, first_symbol long, keys array<{kind}>, begins array<long>, rules binary, rule_lengths binary, symbols binary",
    ).write.parquet(path)


def read_token_files(spark: SparkSession, path: str, key: str = "doc_id", only: Sequence | None = None) -> DataFrame:
    """Every document of the files: its key, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers.  Only one number per
    shard, its share of all ids, meets in one place.  With ``only``, a few keys,
    just their documents are returned, and no symbols but theirs are expanded.
    """
    blocks = spark.read.parquet(path)
    kind = blocks.schema["keys"].dataType.elementType.simpleString()
    shards = blocks.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
    before = shards.select("shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("before"))

    wanted = None if only is None else frozenset(only)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                rules = np.frombuffer(row["rules"], _LITTLE).reshape(-1, 2)
                symbols, first = np.frombuffer(row["symbols"], _LITTLE), row["first_symbol"]
                widths = np.concatenate((np.ones(1, np.int64), np.frombuffer(row["rule_lengths"], _LITTLE)))
                ends = np.concatenate(([0], np.cumsum(widths[np.where(symbols < first, 0, symbols.astype(np.int64) - first + 1)])))
                starts = ends[row["begins"]]
                keys, sizes = pa.array(row["keys"], batch.schema.field("keys").type.value_type), np.diff(starts)
                starts = starts[:-1] + row["start"]
                if wanted is not None:
                    found = np.flatnonzero([name in wanted for name in row["keys"]])
                    symbols = np.concatenate([symbols[row["begins"][at] : row["begins"][at + 1]] for at in found])
                    keys, starts, sizes = keys.take(pa.array(found)), starts[found], sizes[found]
                ids = expand(symbols, rules, first).astype(_LITTLE, copy=False)
                bounds = np.concatenate(([0], 4 * np.cumsum(sizes))).astype(np.int32)
                texts = pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(bounds), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays([keys, pa.array(starts), pa.array(sizes), texts], names=["key", "start", "n_tokens", "ids"])

    if only is not None:
        blocks = blocks.where(F.arrays_overlap("keys", F.array(*map(F.lit, only)).cast(f"array<{kind}>")))
    placed = blocks.join(F.broadcast(before), "shard").withColumn("start", F.col("start") + F.col("before"))
    columns = ["start", "first_symbol", "keys", "begins", "rules", "rule_lengths", "symbols"]
    return placed.select(columns).mapInArrow(read, f"key {kind}, start long, n_tokens long, ids binary").withColumnRenamed("key", key)
