"""Words of many texts at once: positions and hashes in flat arrays, without Python strings.

Texts come from an Arrow column, whose bytes lie in one buffer.  A span's hash is a
polynomial over its elements modulo 2**64, taken as a difference of prefix sums, so
hashing every word, line or window of a batch costs a few array operations.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 21
BASE = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(BASE, -1, 1 << 64)

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
LOWER_VALUES = BYTE_VALUES.copy()
LOWER_VALUES[65:91] = BYTE_VALUES[97:123]


@lru_cache(maxsize=4)
def _powers(base: int, length: int) -> np.ndarray:
    out = np.full(length, base, np.uint64)
    out[0] = 1
    return np.cumprod(out)


def powers(base: int, n: int) -> np.ndarray:
    """base ** 0, 1, ... n-1 modulo 2**64."""
    return _powers(base, max(CHUNK_BYTES + 1, 1 << max(n, 1).bit_length()) if n > CHUNK_BYTES else CHUNK_BYTES + 1)[:n]


def hash_spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of values[start:end] for every span; equal spans have equal hashes."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(BASE, len(values)), out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * powers(INVERSE, len(values) + 1)[starts] + (ends - starts).astype(np.uint64))


class Texts(NamedTuple):
    """A slice of a column of texts: rows first to last, and where each one's bytes lie."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Where words lie in the bytes of ``Texts``; bounds[i]:bounds[i + 1] are those of text i."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def owner(self) -> np.ndarray:
        """The text of each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def texts(column: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[Texts]:
    """Slices of about ``chunk_bytes``; a longer text comes alone.  A null is an empty text."""
    column = column.fill_null("").cast(pa.large_string())
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + chunk_bytes, "right")) - 1)
        last = min(last, len(column))
        yield Texts(first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


def words(part: Texts) -> Words:
    """All words of the texts."""
    inside = ~IS_SPACE[part.data]
    begin, end = inside.copy(), inside.copy()
    begin[1:] &= ~inside[:-1]
    end[:-1] &= ~inside[1:]
    if n := len(inside):
        # Texts follow each other without a space between.
        edge = part.offsets[part.offsets < n]
        begin[edge] = inside[edge]
        edge = part.offsets[part.offsets > 0] - 1
        end[edge] = inside[edge]
    starts, ends = np.flatnonzero(begin), np.flatnonzero(end) + 1
    return Words(starts, ends, np.searchsorted(starts, part.offsets))


def windows(hashes: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """First words of all windows of ``width`` words within one text, and the windows' hashes."""
    left = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(hashes))
    at = np.flatnonzero(left >= width)
    return at, hash_spans(hashes, at, at + width)


def covered(at: np.ndarray, width: int, n: int) -> np.ndarray:
    """Which of ``n`` words lie in a window that starts at one of ``at``."""
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, at, 1)
    np.add.at(change, at + width, -1)
    return np.cumsum(change[:-1]) > 0
