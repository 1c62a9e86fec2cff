"""Whole-array work on the UTF-8 bytes of an Arrow string column.

Texts are never turned into Python strings. A batch is cut into slices of a few megabytes
(a longer text is a slice of its own), so memory follows the longest text and not the number
of rows. Hashes are 64-bit polynomial hashes over a random byte table, so the hash of any
stretch comes from two prefix sums.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15
U64 = np.uint64


class Slice(NamedTuple):
    """Rows ``first_row`` onwards of a column: all their bytes and the bounds of each row."""

    first_row: int
    data: np.ndarray
    bounds: np.ndarray


class Runs(NamedTuple):
    """Stretches of bytes, each inside one row: start, end, row, and the first run of each row."""

    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray
    firsts: np.ndarray


def _random_table(seed: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(1, 1 << 63, 256, dtype=np.uint64) * U64(2) + U64(1)


BYTE_VALUES = _random_table(1)
LOWER_ASCII = np.arange(256)
LOWER_ASCII[65:91] += 32
#: The same values with A-Z read as a-z.
FOLDED_VALUES = BYTE_VALUES[LOWER_ASCII]


def byte_class(contains) -> np.ndarray:
    """A lookup table of 256 booleans from a test of one byte value."""
    return np.fromiter((bool(contains(b)) for b in range(256)), bool, 256)


#: ASCII digits and letters, and every byte of a character outside ASCII.
WORD_BYTES = byte_class(lambda b: 0x30 <= b <= 0x39 or 0x41 <= b <= 0x5A or 0x61 <= b <= 0x7A or b >= 0x80)
#: Everything but the blank and the control characters from tab to carriage return.
INK_BYTES = byte_class(lambda b: b != 0x20 and not 0x09 <= b <= 0x0D)


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string or binary column and the n + 1 bounds of its rows; null is empty."""
    if column.null_count:
        column = pc.fill_null(column, "" if pa.types.is_string(column.type) or pa.types.is_large_string(column.type) else b"")
    column = column.cast(pa.large_binary())
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or bounds[0] == bounds[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[Slice]:
    """The rows of a column in slices of about ``size`` bytes, every row in exactly one."""
    data, bounds = column_bytes(column)
    first, rows = 0, len(bounds) - 1
    while first < rows:
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + size, "right")) - 1)
        yield Slice(first, data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first])
        first = last


_powers = {1: np.ones(1, U64), -1: np.ones(1, U64)}


def powers(n: int, sign: int = 1) -> np.ndarray:
    """BASE ** (sign * i) modulo 2 ** 64 for i below n; kept for the next call."""
    if len(_powers[sign]) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), BASE if sign > 0 else pow(BASE, -1, 1 << 64), U64)
        steps[0] = 1
        _powers[sign] = np.cumprod(steps)
    return _powers[sign][:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """A 64-bit mix in which every input bit reaches every output bit."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def prefix_sums(data: np.ndarray, values: np.ndarray = BYTE_VALUES) -> np.ndarray:
    """Sums that ``stretch_hashes`` takes differences of; one longer than the data."""
    out = np.zeros(len(data) + 1, U64)
    np.cumsum(values[data] * powers(len(data)), out=out[1:])
    return out


def stretch_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each stretch, the same wherever the stretch lies."""
    hashes = (sums[ends] - sums[starts]) * powers(len(sums), -1)[starts]
    return mixed(hashes + (ends - starts).astype(U64))


def runs(part: Slice, members: np.ndarray) -> Runs:
    """The longest runs of bytes of a class; no run crosses rows."""
    inside = members[part.data]
    n = len(inside)
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    edges = part.bounds[(part.bounds > 0) & (part.bounds < n)]
    begins[edges] = inside[edges]
    stops[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(begins)
    firsts = np.searchsorted(starts, part.bounds)
    return Runs(starts, np.flatnonzero(stops) + 1, np.repeat(np.arange(len(part.bounds) - 1), np.diff(firsts)), firsts)


def window_hashes(hashes: np.ndarray, firsts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, row and first run of every window of ``width`` runs; a shorter row is one window."""
    counts = np.diff(firsts)
    windows = np.where(counts > 0, np.maximum(counts - width + 1, 1), 0)
    rows = np.repeat(np.arange(len(counts)), windows)
    ranks = np.arange(len(rows)) - np.repeat(np.cumsum(windows) - windows, windows)
    at = firsts[:-1][rows] + ranks
    padded = np.concatenate([hashes, np.zeros(width, U64)])
    total = padded[at].copy()
    short = counts[rows] < width
    for j in range(1, width):
        step = padded[at + j] * U64(pow(BASE, j, 1 << 64))
        if short.any():
            step[short & (counts[rows] <= j)] = 0
        total += step
    return mixed(total), rows, at
