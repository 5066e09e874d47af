"""Words, word runs and their hashes for whole columns of texts.

All texts of an Arrow column are handled at once as one array of UTF-8 bytes.
The separators of every word rule are single ASCII bytes, so splitting the bytes
is the same as splitting the characters. A null text has no words. Working
memory is about 60 times the size of the texts, so columns are first cut into
slices of a few MB (``sliced``); one text is never cut.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BYTES = np.arange(256, dtype=np.uint8)
_SPACES = np.isin(_BYTES, [9, 10, 11, 12, 13, 32])
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_ALNUM = (_BYTES >= 128) | (_BYTES >= 48) & (_BYTES <= 57) | (_BYTES >= 97) & (_BYTES <= 122) | _UPPER

# Word rules: what each byte becomes; 32 separates words.
#: Runs of characters other than space and U+0009 to U+000D.
SPACED = np.where(_SPACES, 32, _BYTES).astype(np.uint8)
#: The same with A-Z in lower case.
LOWERED = np.where(_UPPER, _BYTES + 32, SPACED).astype(np.uint8)
#: Runs of ASCII letters (in lower case), digits and non-ASCII characters.
PLAIN = np.where(_ALNUM, LOWERED, 32).astype(np.uint8)

_BASE = 0x9E3779B97F4A7C15  # any odd number; this is the 64-bit golden ratio
#: Bytes of text in a slice, and rows at most.
SLICE_BYTES = 1 << 19
SLICE_ROWS = 1 << 20


@cache
def _powers(base: int, bits: int) -> np.ndarray:
    """Powers 0 to 2**bits - 1 of an odd number, modulo 2**64."""
    out = np.ones(1 << bits, np.uint64)
    for k in range(bits):
        out[1 << k : 2 << k] = out[: 1 << k] * np.uint64(pow(base, 1 << k, 2**64))
    return out


def mixed(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Spread 64-bit numbers over the whole 64-bit range (a bijection per seed)."""
    x = x ^ np.uint64((seed * _BASE + 0x2545F4914F6CDD1D) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Texts:
    """The bytes of a text column: ``data``, and where each row starts and ends."""

    def __init__(self, column: pa.Array) -> None:
        column = pc.fill_null(column.cast(pa.large_binary()), b"")
        bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
        data = column.buffers()[2]
        self.data = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]] if data and bounds[-1] > bounds[0] else np.empty(0, np.uint8)
        self.bounds = bounds - bounds[0]
        self.rows = len(column)

    def count(self, flags: np.ndarray) -> np.ndarray:
        """Number of set flags (one per byte) in each row."""
        total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return total[self.bounds[1:]] - total[self.bounds[:-1]]

    def runs(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of every run of set flags; runs end with their row."""
        inner = self.bounds[(self.bounds > 0) & (self.bounds < len(inside))]
        before, after = np.zeros_like(inside), np.zeros_like(inside)
        before[1:], after[:-1] = inside[:-1], inside[1:]
        before[inner], after[inner - 1] = False, False
        return np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1

    def hashes(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each range of ``data``, whatever its place."""
        bits = max(20, len(data).bit_length())
        prefix = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, bits)[: len(data)], out=prefix[1:])
        return mixed((prefix[ends] - prefix[starts]) * _powers(pow(_BASE, -1, 2**64), bits)[starts])


class Words:
    """The words of a text column in order: ``hashes``, and the ``rows`` they stand in.

    ``first`` has the index of each row's first word, and one more for the end.
    """

    def __init__(self, texts: Texts, rule: np.ndarray) -> None:
        data = rule[texts.data]
        self.inside = data != 32
        self.starts, self.ends = texts.runs(self.inside)
        self.hashes = texts.hashes(data, self.starts, self.ends)
        self.first = np.searchsorted(self.starts, texts.bounds)
        self.counts = np.diff(self.first)
        self.rows = np.repeat(np.arange(texts.rows), self.counts)

    def runs(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of every run of ``n`` words within a row, and the index of its first word."""
        count = len(self.hashes) - n + 1
        if count <= 0:
            return np.empty(0, np.uint64), np.empty(0, np.int64)
        total = np.zeros(count, np.uint64)
        for k in range(n):
            total += self.hashes[k : k + count] * np.uint64(pow(_BASE, k + 1, 2**64))
        at = np.flatnonzero(self.rows[:count] == self.rows[n - 1 :])
        return mixed(total[at]), at


def shingles(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct runs of ``n`` words of each row, as rows and 64-bit hashes, in order.

    A row of fewer words has its whole sequence as its only run, and a row without
    words has none.
    """
    hashes, at = words.runs(n)
    parts, owners = [hashes], [words.rows[at]]
    for length in range(1, n):
        rows = np.flatnonzero(words.counts == length)
        total = np.full(len(rows), length, np.uint64)
        for k in range(length):
            total += words.hashes[words.first[rows] + k] * np.uint64(pow(_BASE, k + 1, 2**64))
        parts.append(mixed(total, 2))
        owners.append(rows)
    rows = np.concatenate(owners)
    order = np.argsort(rows, kind="stable")
    rows, hashes = rows[order], np.concatenate(parts)[order]
    starts = np.flatnonzero(np.diff(rows, prepend=-1))
    for start, end in zip(starts, np.append(starts[1:], len(rows))):
        hashes[start:end].sort()
    new = np.diff(rows, prepend=-1) > 0
    new[1:] |= hashes[1:] != hashes[:-1]
    return rows[new], hashes[new]


def repeated(rows: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Flags of the hashes that occur again in their row, and of those seen earlier in it."""
    keys = mixed(hashes ^ mixed(rows.astype(np.uint64), 1))
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    earlier, again = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    earlier[order[1:]] = same
    again[order[1:]] = same
    again[order[:-1]] |= same
    return again, earlier


def sliced(batches: Iterable[pa.RecordBatch], column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each slice holds about ``most`` bytes of ``column``.

    One text is never cut, so a slice holds at least one row.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, min(start + SLICE_ROWS, int(np.searchsorted(ends, before + most, side="right"))))
            yield batch.slice(start, stop - start)
            start = stop
