"""Vectorised views of Arrow text columns: words, rolling hashes, anchors.

Operators that slide windows over text work on whole slices of an Arrow
batch at once.  A slice is one flat byte array with document offsets, so the
cost per document is small even for very short documents, and memory is
bounded by the slice size (one longer document makes a slice of its own).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Hashing a slice takes up to a hundred times its size, and a Python worker keeps much of
# what it once took, so slices are small.
SLICE_BYTES = 256 << 10

# Separators between words: space, tab, line feed, vertical tab, form feed, return.
WORD_SEPARATORS = b"\x20\x09\x0a\x0b\x0c\x0d"

_IS_SEPARATOR = np.zeros(256, dtype=bool)
_IS_SEPARATOR[list(WORD_SEPARATORS)] = True

# An odd multiplier has an inverse modulo 2**64, so the hash of any span can be
# read from two prefix sums.
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into (first row, flat bytes, offsets) slices; a null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    count = len(column)
    _, offsets_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offsets_buffer, dtype=np.int64)[column.offset:column.offset + count + 1]
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer else np.zeros(0, np.uint8)
    first = 0
    while first < count:
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), count)
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


_powers = {"length": 0, "forward": np.ones(0, np.uint64), "backward": np.ones(0, np.uint64)}


def _power_tables(length: int) -> tuple[np.ndarray, np.ndarray]:
    if _powers["length"] < length:
        size = max(length, SLICE_BYTES + 1)
        for name, factor in (("forward", _BASE), ("backward", _INVERSE)):
            table = np.full(size, factor, dtype=np.uint64)
            table[0] = 1
            _powers[name] = np.cumprod(table, dtype=np.uint64)
        _powers["length"] = size
    return _powers["forward"][:length], _powers["backward"][:length]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


def prefix_sums(codes: np.ndarray) -> np.ndarray:
    """Prefix sums from which :func:`span_hashes` reads the hash of any span of ``codes``."""
    forward, _ = _power_tables(len(codes) + 1)
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(codes * forward[:-1], dtype=np.uint64, out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the spans [start, end); equal content gives equal hashes."""
    _, backward = _power_tables(len(sums))
    return mix((sums[ends] - sums[starts]) * backward[starts])


def rolling_hashes(sums: np.ndarray, width: int) -> np.ndarray:
    """Hashes of every window of ``width`` codes, in order of their start."""
    count = len(sums) - width
    if count <= 0:
        return np.zeros(0, np.uint64)
    _, backward = _power_tables(len(sums))
    return mix((sums[width:] - sums[:count]) * backward[:count])


def byte_codes(data: np.ndarray) -> np.ndarray:
    return _BYTE_CODES[data]


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and the word number at which each document starts."""
    inside = ~_IS_SEPARATOR[data]
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every run of ``width`` values, by doubling the covered length."""
    covered = 1
    while covered * 2 <= width:
        values = np.minimum(values[:-covered], values[covered:])
        covered *= 2
    rest = width - covered
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the spans ``values[start:start + length]`` in the order given."""
    before = np.cumsum(lengths) - lengths
    return values[np.arange(int(lengths.sum())) + np.repeat(starts - before, lengths)]
