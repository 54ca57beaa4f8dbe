"""Word and shingle hashes of whole texts, computed with numpy straight from Arrow string buffers.

A word is a maximal run of bytes other than space and the controls 0x09 to 0x0D; the letters A-Z
count as a-z. Texts are worked through in slices of a bounded number of bytes, so memory follows
the slice and the longest single text, not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
SHINGLE_WORDS = 5

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BLOCK = 1 << 18


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP = _powers(_BASE, _BLOCK + 1)
_DOWN = _powers(_BASE_INVERSE, _BLOCK + 1)
CODES = np.random.default_rng(5).integers(1, 1 << 63, 256, dtype=np.uint64)
CODES[65:91] = CODES[97:123]
SPACES = np.zeros(256, bool)
SPACES[[32, 9, 10, 11, 12, 13]] = True
NOT_LETTERS = np.ones(256, bool)
NOT_LETTERS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = False
NOT_TERMS = NOT_LETTERS.copy()
NOT_TERMS[48:58] = False


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; a bijection."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


@dataclass
class Words:
    """Words of consecutive texts: byte spans within ``data``, hashes, and each text's first word."""

    data: np.ndarray
    text_at: np.ndarray
    start: np.ndarray
    end: np.ndarray
    value: np.ndarray
    first: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts())


def string_slices(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Consecutive rows of a string column as ``(first row, bytes, offsets)``; a null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    n = len(column)
    if not n:
        return
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + n + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        stop = max(row + 1, int(np.searchsorted(at, at[row] + slice_bytes, "right")) - 1)
        yield row, raw[at[row] : at[stop]], at[row : stop + 1] - at[row]
        row = stop


def _hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Polynomial hash of each span, from running sums over blocks of bytes."""
    value = np.zeros(len(start), np.uint64)
    word = 0
    while word < len(start):
        base = start[word]
        stop = int(np.searchsorted(end, base + _BLOCK, "right"))
        if stop <= word:  # one word longer than a block: combine its blocks
            total, scale = 0, 1
            for b in range(base, end[word], _BLOCK):
                part = CODES[data[b : min(b + _BLOCK, end[word])]]
                total = (total + scale * int((part * _UP[: len(part)]).sum())) % (1 << 64)
                scale = scale * int(_UP[_BLOCK]) % (1 << 64)
            value[word] = total
            word += 1
            continue
        sums = np.zeros(end[stop - 1] - base + 1, np.uint64)
        np.cumsum(CODES[data[base : end[stop - 1]]] * _UP[: len(sums) - 1], out=sums[1:])
        s, e = start[word:stop] - base, end[word:stop] - base
        value[word:stop] = (sums[e] - sums[s]) * _DOWN[s]
        word = stop
    return mix(value)


def find_words(data: np.ndarray, text_at: np.ndarray, gaps: np.ndarray = SPACES) -> Words:
    """Words of the texts that lie one after another in ``data``; ``gaps`` marks the bytes between words."""
    gap = np.ones(len(data) + 1, bool)
    gap[:-1] = gaps[data]
    inside = ~gap[:-1]
    begins = inside.copy()
    begins[1:] &= gap[:-2]
    finishes = inside & gap[1:]
    cuts = text_at[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    begins[cuts] = inside[cuts]
    finishes[cuts - 1] = inside[cuts - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
    return Words(data, text_at, start, end, _hash_spans(data, start, end), np.searchsorted(start, text_at))


def shingles(words: Words, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each run of ``size`` words and the word it begins at; a shorter text is one run of all its words."""
    n = len(words.value)
    counts = words.counts()
    left = np.repeat(words.first[1:], counts) - np.arange(n)
    value = np.zeros(n, np.uint64)
    for j in range(size):
        m = max(n - j, 0)
        step = value[:m] * np.uint64(_BASE) + words.value[j:] + np.uint64(1)
        value[:m] = np.where(left[:m] > j, step, value[:m])
    whole = left >= size
    firsts = words.first[:-1][(counts > 0) & (counts < size)]
    whole[firsts] = True
    at = np.flatnonzero(whole)
    return mix(value[at]), at
