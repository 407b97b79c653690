"""Vectorised text arithmetic on Arrow batches.

A block is a run of whole texts as one array of UTF-8 bytes with offsets.
Prefix sums of a polynomial over the bytes give the 64-bit hash of any span
(word, line, fixed window) by one subtraction and one product, so a block is
hashed without a Python object per word.  Words are maximal runs of bytes other
than space and the control characters 9 to 13.

Equal spans always have equal hashes; different spans share one with a
probability of about 2^-60 per pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2 << 20

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
BYTE_VALUES = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, 256, dtype=np.uint64)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
LOWERED_VALUES = BYTE_VALUES[LOWER]
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True

_powers: dict[str, np.ndarray] = {}


def _power(kind: str, base: np.uint64, n: int) -> np.ndarray:
    known = _powers.get(kind)
    if known is None or len(known) < n:
        steps = np.full(max(n, BLOCK_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        known = np.cumprod(steps, dtype=np.uint64)
        _powers[kind] = known
    return known[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string or binary column into blocks of whole texts.

    Yields (first row, end row, bytes, offsets).  A block holds at most
    ``limit`` bytes unless a single text is longer.  Null texts are empty.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    large = pa.large_binary()
    column = column.cast(pa.binary() if pa.types.is_string(column.type) else large).cast(large)
    if column.null_count:
        column = column.fill_null(b"")
    n = len(column)
    if not n:
        return
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + n + 1]
    data = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)
    row = 0
    while row < n:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1)
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


class Spans:
    """Span hashes of one block."""

    def __init__(self, data: np.ndarray, lower: bool = False) -> None:
        values = (LOWERED_VALUES if lower else BYTE_VALUES)[data]
        values *= _power("up", BASE, len(data))
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(values, out=self.sums[1:])

    def hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        inverse = _power("down", INVERSE, len(self.sums))
        return mix((self.sums[ends] - self.sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def cut_spans(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Maximal runs of true bytes that do not cross a text's border."""
    n = len(inside)
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    borders = offsets[1:-1]
    borders = borders[borders < n]
    first[borders] = inside[borders]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    before = borders[borders > 0] - 1
    last[before] = inside[before]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and for each text its first word's number
    (with one more entry for the end)."""
    starts, ends = cut_spans(~IS_SPACE[data], offsets)
    return starts, ends, np.searchsorted(starts, offsets)


def lines(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all ``\\n``-separated lines (every text has at least
    one, perhaps empty), and for each text its first line's number."""
    breaks = np.flatnonzero(data == 10)
    text_of = np.searchsorted(offsets, breaks, side="right") - 1
    counts = np.bincount(text_of, minlength=len(offsets) - 1) + 1
    first = np.concatenate(([0], np.cumsum(counts)))
    starts = np.empty(first[-1], dtype=np.int64)
    ends = np.empty(first[-1], dtype=np.int64)
    is_first = np.zeros(first[-1], dtype=bool)
    is_first[first[:-1]] = True
    starts[is_first] = offsets[:-1]
    starts[~is_first] = breaks + 1
    is_last = np.zeros(first[-1], dtype=bool)
    is_last[first[1:] - 1] = True
    ends[is_last] = offsets[1:]
    ends[~is_last] = breaks
    return starts, ends, first


def owner(first: np.ndarray) -> np.ndarray:
    """For each item the number of the text it belongs to."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def windows(hashes: np.ndarray, first: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``k`` items inside one text, with each run's first item."""
    n = len(hashes) - k + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.int64)
    joined = hashes[:n].copy()
    for j in range(1, k):
        joined = joined * BASE + hashes[j : j + n]
    text_of = owner(first)
    whole = text_of[:n] == text_of[k - 1 :]
    return mix(joined[whole]), np.flatnonzero(whole)
