"""Words and word shingles of Arrow text columns as hash arrays.

Everything works on slices of a quarter of a megabyte of text at a time, so memory
does not depend on the batch or partition size, only on the longest text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18
SLICE_ROWS = 1 << 11
SHINGLE_WORDS = 5

_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)
_STEP = np.uint64(0xD6E8FEB86659FD93)

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))

# Bytes that separate words: white space only, or all ASCII but letters and digits.
SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


class Words(NamedTuple):
    """Words of consecutive rows: hashes, byte spans within `data`, and where each row's words begin."""

    first_row: int
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.bounds) - 1

    def row_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(self.rows), np.diff(self.bounds))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = h ^ (h >> np.uint64(32))
    h = h * _STEP
    h ^= h >> np.uint64(29)
    h = h * _STEP
    return h ^ (h >> np.uint64(32))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n + 1, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_POWERS = [_powers(_FACTOR, 2 * SLICE_BYTES), _powers(_INVERSE, 2 * SLICE_BYTES)]


def split_words(texts: pa.Array | pa.ChunkedArray, separators: np.ndarray = PUNCTUATION) -> Iterator[Words]:
    """Lower-cased (A-Z) words between separator bytes. Null texts have no words."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("").cast(pa.large_string())
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        last = int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1
        last = min(max(last, row + 1), row + SLICE_ROWS, len(texts))
        yield _slice_words(row, data[offsets[row]:offsets[last]], offsets[row:last + 1] - offsets[row], separators)
        row = last


def _slice_words(row: int, data: np.ndarray, offsets: np.ndarray, separators: np.ndarray) -> Words:
    text = data.tobytes()
    inside = np.frombuffer(text.translate((~separators).tobytes()), bool)
    begins, finishes = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    finishes[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    begins[edges] = inside[edges]
    finishes[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
    hashes = run_hashes(np.frombuffer(text.translate(_LOWER), np.uint8) + np.uint64(1), starts, ends)
    return Words(row, hashes, starts, ends, np.searchsorted(starts, offsets), data, offsets)


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each run values[start:end]; equal runs have equal hashes wherever they begin."""
    if len(values) < len(_POWERS[0]):
        powers, inverses = _POWERS
    else:
        powers, inverses = _powers(_FACTOR, len(values)), _powers(_INVERSE, len(values))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers[:len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts])


def shingle_hashes(words: Words, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `size` words, and the index of each one's first word.

    A shorter text that has words is one shingle.
    """
    n = len(words.hashes)
    left = np.repeat(words.bounds[1:], np.diff(words.bounds)) - np.arange(n)
    padded = np.concatenate([words.hashes, np.zeros(size, np.uint64)])
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * np.uint64(_FACTOR) + np.where(left > k, padded[k:n + k], np.uint64(0))
    whole = left >= size
    first = words.bounds[:-1][np.diff(words.bounds) > 0]
    whole[first] = True
    kept = np.flatnonzero(whole)
    return mix(total[kept]), kept
