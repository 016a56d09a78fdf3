"""Vectorised word hashing of Arrow text columns.

Words are the runs of bytes other than space and the control characters 9 to
13, with A-Z lower-cased. Each word, and each run of consecutive words, is
known by a 64-bit hash: two different ones meet with a chance of about one in
2^64, which the operators built on this neglect.

Texts are handled in chunks of about a quarter megabyte, so that memory does not grow
with the size of an Arrow batch. A single longer text makes a longer chunk.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15 | 1
_STEP = np.uint64(0xD6E8FEB86659FD93)

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
# Byte values in the hash: letters A-Z count as a-z, and no byte counts as 0.
_VALUE = np.arange(1, 257, dtype=np.uint64)
_VALUE[65:91] += np.uint64(32)
_RAW_VALUE = np.arange(1, 257, dtype=np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values over the whole word."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(29)
    h *= np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(32))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 .. size-1 of the hash base and of its inverse modulo 2^64."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        steps = np.full(size, base, dtype=np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


def chunks(column: pa.Array, rows: int = 1000) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into (first row, bytes, row offsets); null is empty.

    No chunk has more than ``rows`` rows, and only so many are copied at a time.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    for begin in range(0, len(column), rows):
        part = column.slice(begin, rows).cast(pa.large_string()).fill_null("")
        _, offsets, data = part.buffers()
        offsets = np.frombuffer(offsets, dtype=np.int64)[part.offset:part.offset + len(part) + 1]
        data = np.frombuffer(data or b"", dtype=np.uint8)
        row = 0
        while row < len(part):
            end = int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, side="right")) - 1
            end = min(max(end, row + 1), len(part))
            yield begin + row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
            row = end


class Words:
    """The words of the texts in one chunk.

    ``start`` and ``end`` are byte positions, ``hash`` the words' hashes, and
    the words of row r are those from ``first[r]`` to ``first[r + 1]``.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray) -> None:
        self.data = data
        inner = ~_SPACE[data]
        begins, ends = inner.copy(), inner.copy()
        begins[1:] &= ~inner[:-1]
        ends[:-1] &= ~inner[1:]
        edges = offsets[(offsets > 0) & (offsets < len(data))]
        begins[edges] = inner[edges]
        ends[edges - 1] = inner[edges - 1]
        self.start = np.flatnonzero(begins)
        self.end = np.flatnonzero(ends) + 1
        self.first = np.searchsorted(self.start, offsets)
        self._sums, self._inverse = prefix_sums(data, _VALUE)
        self.hash = self._between(self.start, self.end)

    def _between(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._inverse[start])

    def beginnings(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the first ``length`` bytes of all longer words, and which words these are."""
        which = np.flatnonzero(self.end - self.start > length)
        start = self.start[which]
        return self._between(start, start + length) ^ np.uint64(length), which

    def rows(self) -> np.ndarray:
        """The row of every word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def texts(self, which: np.ndarray) -> list[bytes]:
        """The lower-cased bytes of some words."""
        raw = self.data.tobytes()
        return [raw[s:e].lower() for s, e in
                zip(self.start[which].tolist(), self.end[which].tolist(), strict=True)]


def prefix_sums(data: np.ndarray, value: np.ndarray = _RAW_VALUE) -> tuple[np.ndarray, np.ndarray]:
    """Running sums from which the hash of any stretch of bytes follows."""
    size = max(1 << len(data).bit_length(), 2 * CHUNK_BYTES)
    power, inverse = _powers(size)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(value[data] * power[:len(data)], out=sums[1:])
    return sums, inverse


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` consecutive words, and where each row's begin.

    A row with fewer words has its whole sequence as its only run; a row
    without words has none.
    """
    count = np.diff(words.first)
    runs = np.where(count >= size, count - size + 1, (count > 0).astype(count.dtype))
    first = np.concatenate([[0], np.cumsum(runs)])
    at = np.arange(first[-1]) + np.repeat(words.first[:-1] - first[:-1], runs)
    padded = np.concatenate([words.hash, np.zeros(size, dtype=np.uint64)])
    out = np.zeros(len(at), dtype=np.uint64)
    for k in range(size):
        out *= _STEP
        out += padded[at + k]
    for row in np.flatnonzero((count > 0) & (count < size)):
        value = int(count[row])
        for h in words.hash[words.first[row]:words.first[row + 1]].tolist():
            value = (value * int(_STEP) ^ h) % (1 << 64)
        out[first[row]] = value
    return mix(out), first


class HashTable:
    """Positions of known 64-bit hashes, looked up many at a time.

    The hashes are kept sorted. Being spread evenly, they are found from an
    index over their leading bits with a few steps.
    """

    def __init__(self, keys: np.ndarray) -> None:
        self.order = np.argsort(keys, kind="stable")
        self.keys = np.append(keys[self.order], np.uint64(2**64 - 1))
        bits = max(1, int(np.log2(len(keys) + 1)) + 1)
        self.shift = np.uint64(64 - bits)
        slots = self.keys[:-1] >> self.shift
        self.slot = np.searchsorted(slots, np.arange(1 << bits, dtype=np.uint64))

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The position of each hash among the keys given, or -1."""
        if len(self.keys) == 1:
            return np.full(len(hashes), -1)
        at = self.slot[hashes >> self.shift]
        below = np.flatnonzero(self.keys[at] < hashes)
        while len(below):
            at[below] += 1
            below = below[self.keys[at[below]] < hashes[below]]
        at = np.minimum(at, len(self.order) - 1)
        return np.where(self.keys[at] == hashes, self.order[at], -1)
