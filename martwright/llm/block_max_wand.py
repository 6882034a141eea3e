"""Batched threshold retrieval from an inverted index using block-max WAND.

WAND (Broder et al., 2003) skips entries whose term upper bounds sum to less than the threshold;
block maxima (Ding and Suel, 2011) tighten those bounds per block. Blocks here are entry id ranges
shared by all terms (Dimopoulos et al., 2013), so a query's upper bound for each block is a single
sum. Cursors are opened only in blocks whose upper bound reaches the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from martwright.llm.arrays import (
    counts_to_offsets,
    row_indices,
    chunk_slices,
    run_offsets,
    concat_ranges,
)

BLOCK_ENTRIES = 4
# Queries are processed in batches that cover about this many blocks, to bound memory usage.
_BLOCKS_PER_BATCH = 1 << 17

Hits = tuple[np.ndarray, np.ndarray, np.ndarray]


class BlockMaxIndex:
    """Inverted index of (term, entry, impact) postings.

    An entry's score is the sum of its impacts for the query terms. Term and entry ids are
    zero-based. Impacts are integers, so all sums are exact.
    """

    def __init__(self, terms: np.ndarray, entries: np.ndarray, impacts: np.ndarray):
        order = np.lexsort((entries, terms))
        terms = terms[order]
        self.entries = entries[order]
        self.impacts = impacts[order]
        # Segment offsets. A segment ("stretch") is the part of a term's posting list in one block.
        self.stretches = run_offsets(terms, self.entries // BLOCK_ENTRIES)
        starts = self.stretches[:-1]
        self.stretch_block = self.entries[starts] // BLOCK_ENTRIES
        self.stretch_max = np.maximum.reduceat(self.impacts, starts).astype(float)
        self.term_stretches = np.searchsorted(terms[starts], np.arange(terms[-1] + 2))
        self.blocks = int(self.stretch_block.max()) + 1

    def retrieve(
        self, terms: np.ndarray, offsets: np.ndarray, threshold: float
    ) -> Iterator[Hits]:
        """Yield all (query, entry, score) hits at or above ``threshold``, which must be positive.

        Query ``i`` consists of ``terms[offsets[i]:offsets[i + 1]]``, which must be distinct.
        """
        counts = np.diff(self.term_stretches)[terms]
        segment_offsets = counts_to_offsets(counts)[offsets]
        for batch in chunk_slices(
            segment_offsets + self.blocks * np.arange(len(offsets)), _BLOCKS_PER_BATCH
        ):
            term_slice = slice(offsets[batch.start], offsets[batch.stop])
            segments = concat_ranges(
                self.term_stretches[terms[term_slice]], counts[term_slice]
            )
            # Each search id encodes one (query, block) pair.
            base_ids = self.blocks * np.arange(batch.stop - batch.start)
            search_ids = np.repeat(
                base_ids, np.diff(segment_offsets[batch.start : batch.stop + 1])
            )
            search_ids += self.stretch_block[segments]
            is_candidate = (
                np.bincount(search_ids, self.stretch_max[segments]) >= threshold
            )
            candidates = np.flatnonzero(is_candidate[search_ids])
            for hit_search_ids, entries, scores in self._wand(
                search_ids[candidates], segments[candidates], threshold
            ):
                yield batch.start + hit_search_ids // self.blocks, entries, scores

    def _wand(
        self, search_ids: np.ndarray, segments: np.ndarray, threshold: float
    ) -> Iterator[Hits]:
        """Advance one cursor per segment, vectorised across searches, until no pivots remain."""
        cursors = self.stretches[segments]
        while len(cursors):
            order = np.argsort(
                search_ids * BLOCK_ENTRIES + self.entries[cursors] % BLOCK_ENTRIES
            )
            search_ids = search_ids[order]
            segments = segments[order]
            cursors = cursors[order]
            entries = self.entries[cursors]
            offsets = run_offsets(search_ids)
            group_idx = row_indices(offsets)
            starts = offsets[:-1]

            # The pivot is the first cursor whose cumulative upper bound reaches the threshold.
            bounds = counts_to_offsets(self.stretch_max[segments])
            pivots = np.searchsorted(bounds, bounds[starts] + threshold) - 1
            has_pivot = pivots < offsets[1:]
            pivot_entries = entries[np.where(has_pivot, pivots, starts)]

            # If no cursor is behind the pivot, score its entry and advance past it.
            # Otherwise, advance the lagging cursors to the pivot entry.
            is_aligned = has_pivot & (entries[starts] == pivot_entries)
            scores = np.bincount(
                group_idx, self.impacts[cursors] * (entries == pivot_entries[group_idx])
            )
            if (hits := is_aligned & (scores >= threshold)).any():
                yield search_ids[starts][hits], pivot_entries[hits], scores[hits]
            ends = self.stretches[segments + 1]
            seek_targets = (pivot_entries + is_aligned)[group_idx]
            lagging = np.flatnonzero(has_pivot[group_idx] & (entries < seek_targets))
            while len(lagging):
                cursors[lagging] += 1
                lagging = lagging[cursors[lagging] < ends[lagging]]
                lagging = lagging[
                    self.entries[cursors[lagging]] < seek_targets[lagging]
                ]
            active = has_pivot[group_idx] & (cursors < ends)
            search_ids = search_ids[active]
            segments = segments[active]
            cursors = cursors[active]
