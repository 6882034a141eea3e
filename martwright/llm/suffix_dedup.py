"""Remove long byte sequences that already occur in an earlier document, using a suffix array.

Suffixes that start with the same window of bytes are adjacent once sorted. Sorting every suffix
would shuffle fifty times the corpus size, so the suffix array is built sparsely and refined only
where that can change the result:

1. Each window selects an *anchor* position based only on its content (a mod-minimizer; Groot
   Koerkamp and Pibiri, 2024). Consecutive windows that share an anchor form a *segment*, and the
   bytes after the anchor that all of them contain are its *seed*. Equal windows have equal seeds,
   so a segment is pruned if a count-min sketch proves that its seed occurs in no other document.
2. The suffixes at the remaining anchors are sorted, each followed by the rest of its segment. A
   segment that equals one in an earlier document is marked as a duplicate in full.
3. Where different segments share a long enough prefix, the suffixes at their individual windows
   are also sorted. This finds the exact boundaries of every duplicate.

Both sorts use :mod:`martwright.llm.string_sort`. Removal requires equal bytes, never just a hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from martwright.llm.arrays import (
    interval_mask,
    counts_to_offsets,
    pack_binary,
    run_offsets,
    concat_ranges,
    unpack_binary,
)
from martwright.llm.blocks import BLOCK_BYTES, Block, BlockedCorpus, Columns
from martwright.llm.count_min import KeyCounts, estimate_repeats
from martwright.llm.routing import DIRECT_SHARDS, Router
from martwright.llm.runtime import materialise, scratch, select_id_and_text
from martwright.llm.segments import Segments, max_lead
from martwright.llm.string_sort import (
    DIRECT_RANGES,
    RANGE_RECORDS,
    RUNS_SCHEMA,
    common_prefix_lengths,
    merge_ranges,
    pack_sorted_run,
    sort_records,
)
from martwright.operators.joins import union_by_name

# A position (``place``) packs the block number in the high bits and a byte offset in the low bits.
_OFFSET_BITS = 32
# Output of each stage: a sorted run for the next merge, and the duplicate spans it found.
_STEP_SCHEMA = pa.schema(
    [*RUNS_SCHEMA, ("places", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64()))]
)
_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_bytes": pa.int64(),
        "spans": pa.list_(_SPAN_TYPE),
        "kept": pa.binary(),
    }
)


def remove_repeated_bytes(
    docs: DataFrame,
    window: int = 50,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = BLOCK_BYTES,
    range_records: int = RANGE_RECORDS,
    direct_shards: int = DIRECT_SHARDS,
    direct_ranges: int = DIRECT_RANGES,
) -> DataFrame:
    """Remove every sequence of ``window`` UTF-8 bytes also found in a document with a smaller id.

    Returns one row per input row with ``doc_id``, ``n_bytes``, the maximal removed ``spans`` (byte
    offsets, end exclusive) and the ``kept`` bytes, which may be cut mid-character. Matches never
    cross document boundaries and are evaluated against the original input.

    Null texts are treated as empty, and texts shorter than a window are unchanged. Long texts are
    not truncated. Duplicates within a text, or between rows with the same id, are kept. Null ids
    sort last. Other columns are ignored, and empty input produces an empty result.
    """
    if not 1 <= window <= 1000:
        raise ValueError("a window has 1 to 1000 bytes")
    corpus = BlockedCorpus(
        select_id_and_text(docs, id_column, text_column), block_bytes
    )
    stages = _DedupStages(window, range_records)

    def merge_and_scan(runs: DataFrame, layout: np.dtype, scan) -> DataFrame:
        # Ranges can split equal strings between documents, so hot keys do not cause skew.
        widths = layout.itemsize, layout.fields["place"][1]
        return merge_ranges(
            runs, *widths, scan, _STEP_SCHEMA, range_records, direct_ranges
        )

    with scratch(docs.sparkSession) as persist:
        estimates = estimate_repeats(
            corpus, Router(corpus.count, direct_shards), stages.seed_counts
        )
        anchor_runs = persist(
            corpus.revisit(estimates, stages.anchor_runs, _STEP_SCHEMA)
        )
        window_runs = persist(
            merge_and_scan(anchor_runs, stages.anchor_layout, stages.scan_anchors)
        )
        window_matches = merge_and_scan(
            window_runs, stages.window_layout, stages.scan_windows
        )
        matches = union_by_name(
            stage_df.selectExpr("inline(arrays_zip(places, lengths))")
            for stage_df in (anchor_runs, window_runs, window_matches)
        )
        duplicate_spans = materialise(
            matches.selectExpr(
                f"shiftright(places, {_OFFSET_BITS}) AS block",
                f"places % {1 << _OFFSET_BITS} AS start",
                "lengths AS length",
            )
        )
    return corpus.revisit(duplicate_spans, _drop_duplicate_bytes, _RESULT_SCHEMA)


@dataclass(frozen=True)
class _DedupStages:
    """Executor-side stages that run before, between and after the two sorts.

    Each record holds a byte string, the number of windows it covers, its document's rank and the
    position of its first window. Integers are big-endian, so equal strings sort by document.
    """

    window: int
    range_records: int

    @property
    def anchor_layout(self) -> np.dtype:
        return self._layout(("before", "u1", (max_lead(self.window),)), ("lead", ">u2"))

    @property
    def window_layout(self) -> np.dtype:
        return self._layout()

    def _layout(self, *context_fields: tuple) -> np.dtype:
        source_fields = [("windows", ">u2"), ("rank", ">u8"), ("place", ">i8")]
        return np.dtype(
            [("suffix", "u1", (self.window,)), *context_fields, *source_fields]
        )

    def seed_counts(self, block: Block) -> KeyCounts:
        segments = Segments.of(*unpack_binary(block.texts), self.window)
        return KeyCounts(segments.seeds, segments.documents)

    def anchor_runs(self, block: Block, estimates: pa.Table) -> Iterator[Columns]:
        """Emit sorted runs of the block's segments whose seed may occur in another document."""
        data, offsets = unpack_binary(block.texts)
        segments = Segments.of(data, offsets, self.window)
        margin = max_lead(self.window)
        candidate_idx = np.flatnonzero(
            KeyCounts(segments.seeds, segments.documents).repeated(estimates)
        )
        contexts = sliding_window_view(
            np.pad(data, (margin, self.window)), margin + self.window
        )
        relative_offsets = np.arange(-margin, self.window)
        ranks = block.ranks.view(np.uint64) ^ np.uint64(1 << 63)
        for batch_start in range(0, len(candidate_idx), self.range_records):
            batch_idx = candidate_idx[batch_start : batch_start + self.range_records]
            start = segments.starts[batch_idx]
            lead = segments.leads[batch_idx]
            suffix_lengths = segments.sizes[batch_idx] - 1 + self.window - lead
            in_segment = (relative_offsets >= -lead[:, None]) & (
                relative_offsets < suffix_lengths[:, None]
            )
            content = contexts[start + lead] * in_segment
            records = np.empty(len(batch_idx), self.anchor_layout)
            records["before"], records["suffix"] = (
                content[:, :margin],
                content[:, margin:],
            )
            records["lead"], records["windows"] = lead, segments.sizes[batch_idx]
            records["rank"] = ranks[segments.documents[batch_idx]]
            records["place"] = (block.number << _OFFSET_BITS) + start
            yield self._run(records)

    def scan_anchors(
        self, rows: np.ndarray, prefix_lengths: np.ndarray
    ) -> Iterator[Columns]:
        """Emit the duplicate segments, then sorted runs of the remaining candidate windows."""
        records = rows.view(self.anchor_layout).ravel()
        group_offsets, is_duplicate = _group_equal_strings(records, prefix_lengths)
        yield self._step(rows[:0], records[is_duplicate])

        # A window can only match another segment if it ends within its segment's longest common
        # prefix (LCP) with a neighbour. The last segment's successor is in another range.
        lcp = np.append(prefix_lengths[group_offsets[:-1]], self.window)
        max_lcp = np.repeat(np.maximum(lcp[:-1], lcp[1:]), np.diff(group_offsets))
        candidate_counts = np.minimum(
            max_lcp + records["lead"] - self.window + 1, records["windows"]
        )
        unresolved_idx = np.flatnonzero(~is_duplicate & (candidate_counts > 0))
        margin = max_lead(self.window)
        batch_size = max(1, self.range_records // (margin + 1))
        for batch_start in range(0, len(unresolved_idx), batch_size):
            batch_idx = unresolved_idx[batch_start : batch_start + batch_size]
            segments = np.repeat(records[batch_idx], candidate_counts[batch_idx])
            shift = concat_ranges(np.zeros_like(batch_idx), candidate_counts[batch_idx])
            content = np.hstack([segments["before"], segments["suffix"]])
            suffixes = sliding_window_view(content, self.window, axis=1)
            windows = np.empty(len(segments), self.window_layout)
            windows["suffix"] = suffixes[
                np.arange(len(segments)), margin + shift - segments["lead"]
            ]
            windows["windows"], windows["rank"] = 1, segments["rank"]
            windows["place"] = segments["place"] + shift
            yield self._run(windows)

    def scan_windows(
        self, rows: np.ndarray, prefix_lengths: np.ndarray
    ) -> Iterator[Columns]:
        """Emit the duplicate windows."""
        records = rows.view(self.window_layout).ravel()
        yield self._step(
            rows[:0], records[_group_equal_strings(records, prefix_lengths)[1]]
        )

    def _run(self, records: np.ndarray) -> Columns:
        """Build a sorted run, reporting local cross-document duplicates without shuffling them."""
        rows = sort_records(records.view(np.uint8).reshape(len(records), -1))
        records = rows.view(records.dtype).ravel()
        _, is_duplicate = _group_equal_strings(records, common_prefix_lengths(rows))
        return self._step(rows[~is_duplicate], records[is_duplicate])

    def _step(self, run: np.ndarray, repeats: np.ndarray) -> Columns:
        return {
            **pack_sorted_run(run, self.range_records),
            "places": [repeats["place"].astype(np.int64)],
            "lengths": [repeats["windows"].astype(np.int64) + self.window - 1],
        }


def _group_equal_strings(
    records: np.ndarray, prefix_lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets of equal-string groups and a mask of duplicates of earlier documents."""
    string_width = records.dtype.fields["rank"][1]
    group_offsets = np.append(
        np.flatnonzero(prefix_lengths < string_width), len(records)
    )
    min_ranks = np.repeat(records["rank"][group_offsets[:-1]], np.diff(group_offsets))
    return group_offsets, records["rank"] > min_ranks


def _drop_duplicate_bytes(block: Block, repeats: pa.Table) -> Iterator[Columns]:
    data, offsets = unpack_binary(block.texts)
    match_starts = repeats["start"].to_numpy()
    is_duplicate = interval_mask(
        match_starts, match_starts + repeats["length"].to_numpy(), len(data)
    )
    boundaries = np.union1d(run_offsets(is_duplicate), offsets)
    is_span = is_duplicate[boundaries[:-1]]
    starts = boundaries[:-1][is_span]
    ends = boundaries[1:][is_span]
    span_offsets = np.searchsorted(starts, offsets)
    doc_starts = np.repeat(offsets[:-1], np.diff(span_offsets))
    spans = pa.StructArray.from_arrays(
        [starts - doc_starts, ends - doc_starts], fields=list(_SPAN_TYPE)
    )
    yield {
        "doc_id": block.ids,
        "n_bytes": np.diff(offsets),
        "spans": pa.ListArray.from_arrays(span_offsets, spans),
        "kept": pack_binary(
            data[~is_duplicate],
            offsets - counts_to_offsets(ends - starts)[span_offsets],
        ),
    }
