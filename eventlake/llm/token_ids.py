"""Token ids of whole texts from a byte-level BPE tokenizer, encoded once per distinct word.

Byte-level BPE never merges across the start of a run of white space, so a
text's ids are those of its pieces (white space and the word after it) in order.
Words repeat far more often than texts, which makes a cache of encoded pieces
several times faster than encoding texts.
"""

from __future__ import annotations

import functools
import itertools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from eventlake.llm.words import IS_SEPARATOR, text_bytes

TOKENIZER_FILE = "byte_bpe_50k.json"

_ASCII_SPACE = frozenset(" \t\n\v\f\r")
# A byte before a character's last one, if that character may be white space beyond ASCII.
_BEFORE_WIDE_SPACE = (0xC2, 0x80, 0x81, 0x9A)
# Pieces a worker keeps (about 200 bytes each) before it starts afresh.
_CACHE_PIECES = 1_000_000
# Longer pieces are seldom seen twice.
_CACHED_CHARS = 40
# New pieces that are encoded as one text.
_JOINED_PIECES = 200
# Text that is encoded at a time; the more, the fewer words are looked up again.
_SLICE_BYTES = 3 << 20


def tokenizer_path(folder: str | None = None) -> str:
    """The byte-level BPE file in a folder of tokenizers, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def find_pieces(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where the pieces of some texts start in their UTF-8 bytes: at every text, and at white space after something else."""
    space = IS_SEPARATOR[data]
    first = space.copy()
    first[1:] &= ~space[:-1]
    # White space may go on from a character beyond ASCII; a longer piece is right in any case.
    after_wide = np.flatnonzero(first[2:] & (data[1:-1] >= 0x80)) + 2
    first[after_wide[np.isin(data[after_wide - 2], _BEFORE_WIDE_SPACE)]] = False
    first[offsets[offsets < len(data)]] = True
    return np.flatnonzero(first)


def text_slices(batch: pa.RecordBatch, column: int) -> Iterator[pa.RecordBatch]:
    """A batch in slices with a bounded amount of text, or a single row each."""
    before = np.cumsum([0, *pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)[:-1]])
    begins = np.flatnonzero(np.diff(before[: len(batch)] // _SLICE_BYTES, prepend=-1)).tolist()
    for begin, end in itertools.pairwise([*begins, len(batch)]):
        yield batch.slice(begin, end - begin)


class PieceEncoder:
    """Encodes texts to ids."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        self.known: dict[str, bytes] = {}
        vocabulary = self.tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))  # a character of a token stands for a byte

    def _learn(self, pieces: list[str]) -> None:
        """Encode new pieces, many as one text: no token crosses to a piece that starts with white space after something else."""
        apart = [piece for piece in pieces if piece[0] not in _ASCII_SPACE or piece[-1].isspace()]
        alone = set(apart)
        joined = [piece for piece in pieces if piece not in alone] if apart else pieces
        texts = ["".join(joined[at : at + _JOINED_PIECES]) for at in range(0, len(joined), _JOINED_PIECES)]
        encoded = self.tokenizer.encode_batch_fast(texts + apart, add_special_tokens=False)
        ids = np.fromiter(itertools.chain.from_iterable(x.ids for x in encoded), np.uint32)
        pieces = joined + apart
        ends = np.cumsum([len(piece.encode()) for piece in pieces])
        cuts = 4 * (np.searchsorted(np.cumsum(self.token_bytes[ids]), ends) + 1)
        data = ids.tobytes()
        self.known.update(zip(pieces, [data[a:b] for a, b in itertools.pairwise([0, *cuts.tolist()])], strict=True))

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each followed by ``end_id``, and where every text begins in them (one more entry ends the last)."""
        data, offsets = text_bytes(texts)
        starts = find_pieces(data, offsets)
        buffers = [None, pa.py_buffer(np.append(starts, len(data))), pa.py_buffer(data)]
        pieces = pa.Array.from_buffers(pa.large_string(), len(starts), buffers).dictionary_encode()
        names = pieces.dictionary.to_pylist()
        if len(self.known) > _CACHE_PIECES:
            self.known = {}
        found = list(map(self.known.get, names))
        if new := [name for name, ids in zip(names, found, strict=True) if ids is None]:
            self._learn(new)
            found = list(map(self.known.get, names))
        found = pa.array(found, pa.large_binary())
        for name in new:
            if len(name) > _CACHED_CHARS:
                del self.known[name]

        _, offsets_of_ids, joined = found.take(pieces.indices).buffers()
        ends = np.frombuffer(offsets_of_ids, np.int64)[: len(starts) + 1] // 4 if len(starts) else np.zeros(1, np.int64)
        ids = np.frombuffer(joined or b"", np.uint32)[: ends[-1]]
        bounds = ends[np.searchsorted(starts, offsets)]
        return np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> PieceEncoder:
    """The encoder of a tokenizer file, one per Python worker."""
    return PieceEncoder(path)
