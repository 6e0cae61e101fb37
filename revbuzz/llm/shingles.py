"""Distinct word shingles of whole texts as 64-bit hashes, computed on flat arrays.

A word is a run of characters other than space, tab, newline, vertical tab,
form feed and carriage return, with A-Z lower-cased. A text's shingles are
its runs of `width` words; a text with fewer words has its whole word sequence
as its one shingle, and a text without words has none.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_STEP = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2**64
_STEP_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTES = np.arange(256)
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES)
_VALUES = mix(_LOWER.astype(np.uint64) + np.uint64(1))
_IN_WORD = ~np.isin(_BYTES, [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(size, _STEP), np.full(size, _STEP_INVERSE)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of every word, its row and its bytes, in text order."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    inside = _IN_WORD[data]
    row_start = np.zeros(len(data) + 1, bool)
    row_start[offsets] = True
    first = inside.copy()
    first[1:] &= ~inside[:-1] | row_start[1:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:] | row_start[1:-1]
    first, after = np.flatnonzero(first), np.flatnonzero(last) + 1
    up, down = _powers(1 << max(10, int(len(data)).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUES[data] * up[:len(data)], out=sums[1:])
    hashes = mix((sums[after] - sums[first]) * down[first] + (after - first).astype(np.uint64))
    return hashes, np.searchsorted(offsets, first, "right") - 1, after - first


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Each row's distinct shingle hashes in ascending order, and their row offsets."""
    rows = len(offsets) - 1
    words, row, _ = word_hashes(data, offsets)
    counts = np.bincount(row, minlength=rows)
    shingles = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    row_first = np.concatenate([[0], np.cumsum(counts)])
    ends = np.concatenate([[0], np.cumsum(shingles)])
    out = np.zeros(ends[-1], np.uint64)
    owner = np.repeat(np.arange(rows), shingles)
    start = np.arange(ends[-1]) - ends[owner] + row_first[owner]
    length = np.minimum(counts, width)[owner]
    for k in range(width):
        more = length > k
        out[more] = mix(out[more] * _STEP + words[start[more] + k] + np.uint64(k + 1))
    for a, b in zip(ends[:-1], ends[1:]):
        out[a:b].sort()
    keep = np.ones(len(out), bool)
    keep[1:] = (out[1:] != out[:-1]) | (owner[1:] != owner[:-1])
    return out[keep], np.concatenate([[0], np.cumsum(np.bincount(owner[keep], minlength=rows))])
