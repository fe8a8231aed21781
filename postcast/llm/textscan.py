"""Words of whole Arrow string columns, found with array operations.

A word is a run of bytes of one class; the texts are UTF-8, so a class that
holds all bytes from 0x80 treats every character beyond ASCII as part of a
word. Each word gets a 64-bit key computed from its lower-cased bytes (A-Z
only), so equal words have equal keys in every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text handled at once; bounds the memory of the arrays below. A
# longer text is scanned in pieces that end between words.
PIECE_BYTES = 1 << 20

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

# Letters, digits and everything beyond ASCII, after lower-casing.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True

# Everything but space and the control characters tab to carriage return.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[9:14] = NOT_SPACE[32] = False

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit integers (the MurmurHash3 finaliser)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


class Words(NamedTuple):
    """The words of a column in order: row, byte range in ``data`` and key.

    ``first[r]`` to ``first[r + 1]`` are the words of row r.
    """

    data: np.ndarray
    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    key: np.ndarray
    first: np.ndarray


def slices(batches: Iterator[pa.RecordBatch], column: str, most_bytes: int = 4 * PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose texts hold about ``most_bytes`` at most
    (a single longer text stays whole)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // most_bytes
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and the offsets of its rows; null counts as empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset: column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]: offsets[-1]], offsets - offsets[0]


class WordScanner:
    """Finds words and their keys; one object serves all batches of a task."""

    def __init__(self, members: np.ndarray = ALPHANUMERIC) -> None:
        self.members = members
        self._grow(PIECE_BYTES)

    def _grow(self, size: int) -> None:
        ones = np.ones(size + 1, np.uint64)
        ones[1:] = _BASE
        self.powers = np.cumprod(ones)
        ones[1:] = _BASE_INVERSE
        self.inverses = np.cumprod(ones)

    def scan(self, column: pa.Array) -> Words:
        data, offsets = text_buffer(column)
        low = LOWER[data]
        inside = self.members[low]
        edge = np.zeros(len(data) + 1, bool)
        edge[offsets] = True
        starts, ends, keys = [], [], []
        at = 0
        while at < len(data):
            stop = min(at + PIECE_BYTES, len(data))
            if stop < len(data):
                gaps = np.flatnonzero(~inside[at:stop] | edge[at:stop])
                if len(gaps) and gaps[-1] > 0:
                    stop = at + int(gaps[-1])
                else:  # one word fills the piece: take all of it
                    rest = ~inside[stop:] | edge[stop:-1]
                    stop = stop + int(rest.argmax()) if rest.any() else len(data)
            part = inside[at:stop]
            joined = part[1:] & part[:-1] & ~edge[at + 1: stop]
            first = part.copy()
            first[1:] &= ~joined
            last = part.copy()
            last[:-1] &= ~joined
            a, b = np.flatnonzero(first), np.flatnonzero(last) + 1
            if len(part) >= len(self.powers):
                self._grow(len(part))
            sums = np.zeros(len(part) + 1, np.uint64)
            np.cumsum((low[at:stop].astype(np.uint64) + np.uint64(1)) * self.powers[: len(part)], out=sums[1:])
            keys.append(mix((sums[b] - sums[a]) * self.inverses[a]))
            starts.append(a + at)
            ends.append(b + at)
            at = stop
        start = np.concatenate(starts) if starts else np.zeros(0, np.int64)
        end = np.concatenate(ends) if ends else np.zeros(0, np.int64)
        key = np.concatenate(keys) if keys else np.zeros(0, np.uint64)
        first = np.searchsorted(start, offsets)
        row = np.repeat(np.arange(len(column)), np.diff(first))
        return Words(low, row, start, end, key, first)


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and key of every run of ``size`` consecutive words; a text with
    fewer words, but not none, is one run."""
    n = len(words.key)
    if not n:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    index = np.arange(n)
    stop = words.first[words.row + 1]
    kept = (index + size <= stop) | (index == words.first[words.row])
    index, stop = index[kept], stop[kept]
    key = np.zeros(len(index), np.uint64)
    for k in range(size):
        word = np.where(index + k < stop, words.key[np.minimum(index + k, n - 1)], np.uint64(0))
        key = key * _BASE + word
    return words.row[index], mix(key)
