"""Words, lines and rolling hashes of many texts at once, in numpy.

The functions work on the bytes of an Arrow string column, so a task handles thousands of texts
with a few array operations. Slices of about a megabyte keep memory small whatever the column
holds; a longer text gets a slice of its own.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
WORD = re.compile(r"[^\x20\x09-\x0D]+")

_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_ODD = 0x9E3779B97F4A7C15 | 5
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
_FOLDED = np.array([ord(c.lower()) if len(c.lower()) == 1 else ord(c) for c in map(chr, range(0x180))], np.uint32)
_powers = np.ones((2, 1), np.uint64)


def byte_set(characters: str) -> np.ndarray:
    """A 256-entry lookup table that is true for the given ASCII characters."""
    return np.isin(np.arange(256), list(characters.encode("ascii")))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(32))


def _odd_powers(count: int) -> np.ndarray:
    """Powers of an odd number and of its inverse modulo 2**64, at least ``count`` of each."""
    global _powers
    if _powers.shape[1] < count:
        size = max(count, SLICE_BYTES + 4096)
        bases = np.array([[_ODD], [pow(_ODD, -1, 1 << 64)]], np.uint64)
        table = np.repeat(bases, size, axis=1)
        table[:, 0] = 1
        _powers = np.multiply.accumulate(table, axis=1)
    return _powers


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of ``values[start:end]`` for each span; equal content has equal hashes."""
    power, inverse = _odd_powers(len(values) + 1)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * power[: len(values)], out=total[1:])
    return mixed((total[ends] - total[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


@dataclass
class Texts:
    """Neighbouring texts of a column as one byte array.

    ``offsets`` has the start of each text and the end of the last; words are maximal runs
    without blanks, tabs, line feeds, vertical tabs, form feeds and carriage returns.
    """

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum of one value per byte within each text."""
        return run_sums(values, self.offsets)

    def byte_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return span_hashes(_BYTE_VALUES[self.data], starts, ends)

    @cached_property
    def in_word(self) -> np.ndarray:
        return ~_SPACE[self.data]

    @cached_property
    def letters(self) -> np.ndarray:
        """True for the first byte of each character."""
        return (self.data & 0xC0) != 0x80

    @cached_property
    def starts(self) -> np.ndarray:
        """Start of each word."""
        edge = self.in_word.copy()
        edge[1:] &= ~self.in_word[:-1]
        at = self.offsets[:-1][np.diff(self.offsets) > 0]
        edge[at] = self.in_word[at]
        return np.flatnonzero(edge)

    @cached_property
    def ends(self) -> np.ndarray:
        """End of each word."""
        edge = self.in_word.copy()
        edge[:-1] &= ~self.in_word[1:]
        at = self.offsets[1:][np.diff(self.offsets) > 0] - 1
        edge[at] = self.in_word[at]
        return np.flatnonzero(edge) + 1

    @cached_property
    def bounds(self) -> np.ndarray:
        """Number of the first word of each text, and the number of words."""
        return np.searchsorted(self.starts, self.offsets)

    @cached_property
    def rows(self) -> np.ndarray:
        """Text of each word."""
        return np.repeat(np.arange(len(self)), np.diff(self.bounds))

    @cached_property
    def word_hashes(self) -> np.ndarray:
        return self.byte_hashes(self.starts, self.ends)

    def windows(self, length: int) -> np.ndarray:
        """First words of the windows of ``length`` words that lie within one text."""
        last = len(self.starts) - length
        if last < 0:
            return np.empty(0, np.int64)
        return np.flatnonzero(self.rows[: last + 1] == self.rows[length - 1 :])

    def characters(self) -> tuple[np.ndarray, np.ndarray]:
        """Code points, Latin letters in lower case, and the offsets of the texts among them."""
        points = np.frombuffer(self.data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
        latin = points < len(_FOLDED)
        points = np.where(latin, _FOLDED[np.where(latin, points, 0)], points)
        return points, np.concatenate([[0], np.cumsum(self.letters)])[self.offsets]

    def lowered(self) -> Texts:
        """The same texts with A-Z in lower case."""
        upper = (self.data >= 65) & (self.data <= 90)
        return Texts(self.first, self.data + (upper * 32).astype(np.uint8), self.offsets)


def run_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between neighbouring offsets."""
    total = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]


def runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last-plus-one place of each run of equal values."""
    first = np.flatnonzero(np.append(len(values) > 0, values[1:] != values[:-1]))
    return first, np.append(first[1:], len(values))[: len(first)]


def covered(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """True for the positions below ``size`` that lie in any of the spans."""
    change = np.bincount(starts, minlength=size + 1) - np.bincount(ends, minlength=size + 1)
    return np.cumsum(change)[:size] > 0


def repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key, whether it occurs more than once, and whether it occurs earlier."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    again, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:]] = same
    again[order[1:]] = same
    again[order[:-1]] |= same
    return again, later


def slices(column: pa.Array | pa.ChunkedArray, limit: int = SLICE_BYTES) -> Iterator[Texts]:
    """The texts of a string column in slices of about ``limit`` bytes; null counts as empty."""
    for array in column.chunks if isinstance(column, pa.ChunkedArray) else [column]:
        array = array.cast(pa.large_string()).fill_null("")
        _, offsets, data = array.buffers()
        if not len(array):
            continue
        ends = np.frombuffer(offsets, np.int64)[array.offset : array.offset + len(array) + 1]
        held = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
        at = 0
        while at < len(array):
            to = max(at + 1, int(np.searchsorted(ends, ends[at] + limit, "right")) - 1)
            yield Texts(at, held[ends[at] : ends[to]], ends[at : to + 1] - ends[at])
            at = to
