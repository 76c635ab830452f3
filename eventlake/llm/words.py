"""Words of UTF-8 text and their rolling hashes, vectorised over whole Arrow batches.

A word is a run of bytes other than space, tab, newline, vertical tab, form feed
and carriage return.  ``bytes.split()`` cuts at exactly these bytes, too.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The same words as a regular expression for SQL functions and Python.
SEPARATORS = r"[\x20\x09-\x0D]+"

_IS_WORD = np.ones(256, bool)
_IS_WORD[[0x20, *range(0x09, 0x0E)]] = False
IS_SEPARATOR = ~_IS_WORD
_CODES = np.random.default_rng(20).integers(1, 2**64, 256, np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
# Bytes hashed at a time; a longer word extends its slice.
_SLICE = 1 << 20


class Words(NamedTuple):
    """Words of a batch of texts: 64-bit hashes, and where each text's words begin (one more entry ends the last)."""

    hashes: np.ndarray
    bounds: np.ndarray


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_powers_up, _powers_down = _powers(_BASE, _SLICE + 1), _powers(_INVERSE, _SLICE + 1)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column, and each text's offset in them; a null text is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return raw[ends[0] : ends[-1]], ends - ends[0]


def mix(hashes: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit hashes over all their bits."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(29))


def find_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where every word of some texts starts and ends in their bytes; no word crosses from one text to the next."""
    inside = np.concatenate(([False], _IS_WORD[data], [False]))
    first, last = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    first[edges] |= inside[1:-1][edges]
    last[edges - 1] |= inside[1:-1][edges - 1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def hash_words(texts: pa.Array) -> Words:
    """Hash every word of every text with a polynomial over its bytes."""
    data, offsets = text_bytes(texts)
    starts, ends = find_words(data, offsets)
    hashes = np.empty(len(starts), np.uint64)
    done = 0
    while done < len(starts):
        origin = starts[done]
        upto = max(done + 1, int(np.searchsorted(ends, origin + _SLICE, "right")))
        size = int(ends[upto - 1] - origin)
        up, down = (_powers_up, _powers_down) if size <= _SLICE else (_powers(_BASE, size + 1), _powers(_INVERSE, size + 1))
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_CODES[data[origin : origin + size]] * up[:size], dtype=np.uint64)))
        begin = starts[done:upto] - origin
        hashes[done:upto] = (sums[ends[done:upto] - origin] - sums[begin]) * down[begin]
        done = upto
    return Words(mix(hashes), np.searchsorted(starts, offsets))


def hash_windows(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` consecutive words, in order, built up by doubling."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out, have = np.zeros(n, np.uint64), 0
    power, width, factor = words, 1, _BASE
    while True:
        if size & width:
            out = out * np.uint64(factor) + power[have : have + n]
            have += width
        if 2 * width > size:
            return mix(out)
        power = power[:-width] * np.uint64(factor) + power[width:]
        width, factor = 2 * width, factor * factor % 2**64


def window_starts(bounds: np.ndarray, size: int) -> np.ndarray:
    """For every word: whether a run of ``size`` words that begins there stays within its text."""
    ends = np.repeat(bounds[1:], np.diff(bounds))
    return np.arange(len(ends)) + size <= ends
