"""Pack tokenised documents into training sequences of a fixed length, with little unused space.

Method: bounded-space online best fit.  Each task keeps a fixed number of open
sequences, found through a bitset of their free space: a piece goes to the open
sequence with the least free space that still holds it.  When none does and all
places are taken, the fullest open sequence closes to make room for a new one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.llm.token_ids import encoder

SEQUENCE_TOKENS = 1024
OPEN_SEQUENCES = 1024
# Documents encoded at a time; their longest pieces are placed first.
_DOCUMENTS_AT_ONCE = 1000

PIECE_SCHEMA = "piece int, start long, length long, ids binary, sequence_id long, offset long"


class OpenSequences:
    """The open sequences of one task, by free space."""

    def __init__(self, capacity: int, places: int):
        self.capacity, self.places = capacity, places
        self.with_free: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.bits = 0  # bit f is set while a sequence with f free tokens is open
        self.open = self.made = 0

    def _take(self, free: int) -> int:
        """Remove one sequence with this free space."""
        sequence = self.with_free[free].pop()
        if not self.with_free[free]:
            self.bits ^= 1 << free
        self.open -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """The sequence and the offset in it where a piece of ``length`` tokens goes."""
        if fitting := self.bits >> length:
            free = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(free)
        else:
            if self.open == self.places:
                self._take((self.bits & -self.bits).bit_length() - 1)
            sequence, free = self.made, self.capacity
            self.made += 1
        if left := free - length:
            self.with_free[left].append(sequence)
            self.bits |= 1 << left
            self.open += 1
        return sequence, self.capacity - free


def cut(n_tokens: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: whole sequences, after a shorter first piece if they don't divide it."""
    first = n_tokens % capacity
    return ([(0, first)] if first else []) + [(at, capacity) for at in range(first, n_tokens, capacity)]


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    capacity: int = SEQUENCE_TOKENS,
    open_sequences: int = OPEN_SEQUENCES,
    key: str = "doc_id",
) -> DataFrame:
    """One row per piece of a document: its token ids, and its place in a packed sequence.

    ``tokenizer`` is the path of a byte-level BPE file that every executor can
    read.  Each document's ids end with ``end_id``, so an empty or null text is
    a piece of one token.  Only documents longer than ``capacity`` are cut.
    ``ids`` holds little-endian unsigned 32-bit integers.  Rows with equal keys
    are packed separately; an empty table gives no rows.

    The work is one pass over the documents without a shuffle.  Sequences are
    never shared between partitions, each of which leaves its last ones partly
    empty: a few in a thousand for partitions of some thousand documents.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = OpenSequences(capacity, open_sequences)
        first_id = TaskContext.get().partitionId() << 40
        for batch in batches:
            for at in range(0, len(batch), _DOCUMENTS_AT_ONCE):
                part = batch.slice(at, _DOCUMENTS_AT_ONCE)
                ids, bounds = encoder(tokenizer).encode(part.column(1), end_id)
                pieces = [(row, i, *piece) for row, n in enumerate(np.diff(bounds).tolist()) for i, piece in enumerate(cut(n, capacity))]
                rows, numbers, starts, lengths = np.array(pieces, np.int64).T
                places = np.empty((len(pieces), 2), np.int64)
                for i in np.argsort(-lengths, kind="stable").tolist():
                    places[i] = sequences.place(pieces[i][3])
                begins, data = bounds[rows] + starts, ids.astype("<u4").tobytes()
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0).take(pa.array(rows)),
                        pa.array(numbers.astype(np.int32)),
                        pa.array(starts),
                        pa.array(lengths),
                        pa.array([data[4 * a : 4 * b] for a, b in zip(begins.tolist(), (begins + lengths).tolist(), strict=True)], pa.binary()),
                        pa.array(places[:, 0] + first_id),
                        pa.array(places[:, 1]),
                    ],
                    names=["key", *(field.split()[0] for field in PIECE_SCHEMA.split(", "))],
                )

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("key"), F.col("text")).mapInArrow(pack, f"key {kind}, {PIECE_SCHEMA}").withColumnRenamed("key", key)
