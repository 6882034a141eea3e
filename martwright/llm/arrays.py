"""NumPy and Arrow helpers for ragged arrays, stored as flat values plus row offsets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike

# Odd 64-bit multipliers with well-distributed bits, taken from the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each flat value."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + count)``."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Like ``np.unique``, but always sort-based, which is much faster for integers."""
    values = np.sort(values)
    return values[run_offsets(values)[:-1]]


def interval_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` that is true inside any of the half-open intervals."""
    coverage = np.zeros(size + 1, np.int32)
    np.add.at(coverage, starts, np.int32(1))
    np.add.at(coverage, ends, np.int32(-1))
    return np.cumsum(coverage, out=coverage)[:-1] > 0


def chunk_slices(offsets: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into slices of at most ``limit`` values; an oversized row gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the raw bytes of each row's values into one Arrow binary value."""
    offsets_buffer = pa.py_buffer(np.asarray(offsets, np.int64) * values.itemsize)
    data = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, offsets_buffer, data]
    )


def unpack_binary(
    column: pa.Array | pa.ChunkedArray, dtype: DTypeLike = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary or string column into flat values and offsets, treating null as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offsets_buffer, data = column.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
    )
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective uint64 bit mixer that diffuses each input bit across the output."""
    values = values ^ (values >> np.uint64(32))
    values *= _MIX_MULTIPLIER
    values ^= values >> np.uint64(29)
    return values


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the 64-bit hash of each ordered pair."""
    return mix64(left * _GOLDEN_GAMMA + right)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` hashes by repeatedly doubling the span."""
    span = 1
    while span < width:
        step = min(span, width - span)
        span += step
        hashes = combine_hashes(hashes[:-step], hashes[step:] + np.uint64(span))
    return hashes
