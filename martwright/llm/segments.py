"""Group sliding byte windows into content-defined segments, anchoring equal windows identically."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from martwright.llm.arrays import combine_hashes, run_offsets, mix64

# A window's anchor is derived from its minimizer: the lowest-hashing substring of this length.
PROBE_BYTES = 7
# Compute anchors in batches of this many windows so that the arrays fit in the CPU cache.
_STRIDE = 1 << 15
_POSITION_MASK = np.uint64(0xFFFF)


def max_lead(window: int) -> int:
    """Return the maximum offset of an anchor from the start of its window."""
    return max(window - PROBE_BYTES, 0) // 2


@dataclass(frozen=True)
class Segments:
    """Runs of consecutive windows that share an anchor; each window is in exactly one segment.

    A segment has ``size`` windows beginning at ``start``, and its anchor is at ``start + lead``.
    ``seeds`` are hashes of the ``window - max_lead(window)`` bytes starting at each anchor.
    """

    documents: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    leads: np.ndarray
    seeds: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray, offsets: np.ndarray, window: int) -> Segments:
        """Build segments for the texts in ``data``, delimited by ``offsets``."""
        padded = np.pad(data, (0, window + 8))
        uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
        anchors = np.empty(len(data), np.uint32)
        for start in range(0, len(data), _STRIDE):
            num_windows = min(_STRIDE, len(data) - start)
            anchors[start : start + num_windows] = start + _find_anchors(
                uint64_view[start:], num_windows, window
            )

        start_limits = np.maximum(offsets[1:] - window + 1, offsets[:-1])
        is_boundary = np.zeros(len(data) + 1, bool)
        for positions in (run_offsets(anchors), offsets, start_limits):
            is_boundary[positions] = True
        boundaries = np.flatnonzero(is_boundary)
        doc_indices = np.searchsorted(offsets, boundaries[:-1], "right") - 1
        in_bounds = boundaries[:-1] < start_limits[doc_indices]
        starts = boundaries[:-1][in_bounds]
        anchor_offsets = anchors[starts] - starts
        seeds = _hash_substrings(
            uint64_view, starts + anchor_offsets, window - max_lead(window)
        )
        return cls(
            doc_indices[in_bounds],
            starts,
            np.diff(boundaries)[in_bounds],
            anchor_offsets,
            seeds,
        )


def _find_anchors(uint64_view: np.ndarray, num_windows: int, window: int) -> np.ndarray:
    """Return the first ``num_windows`` minimizer positions, wrapped to each window's first half."""
    num_probes = max(window - PROBE_BYTES, 0) + 1
    hashes = mix64(
        _first_bytes(
            uint64_view[: num_windows + num_probes - 1], min(window, PROBE_BYTES)
        )
    )
    minimizers = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span < num_probes:
        step = min(span, num_probes - span)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        span = span + step
    positions = (minimizers & _POSITION_MASK).astype(np.int32)
    midpoint = max_lead(window) + 1
    return positions - np.int32(midpoint) * (
        positions - np.arange(num_windows, dtype=np.int32) >= midpoint
    )


def _hash_substrings(
    uint64_view: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    hashes = np.ones(len(starts), np.uint64)
    for offset in range(0, length, 8):
        hashes = combine_hashes(
            hashes, _first_bytes(uint64_view[starts + offset], min(8, length - offset))
        )
    return hashes


def _first_bytes(values: np.ndarray, num_bytes: int) -> np.ndarray:
    return values & np.uint64((1 << 8 * num_bytes) - 1)
