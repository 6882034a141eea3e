"""Remove long word sequences that already occur in an earlier document.

Most windows in a corpus are unique, and grouping them all would shuffle several times its size.
The first pass therefore counts them in a count-min sketch, at four bytes each. The second pass
groups only the windows the sketch flags as repeated. It never underestimates, so none are missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from martwright.llm.arrays import (
    interval_mask,
    counts_to_offsets,
    row_indices,
    pack_binary,
    run_offsets,
    concat_ranges,
    unpack_binary,
    window_hashes,
)
from martwright.llm.blocks import BLOCK_BYTES, Block, BlockedCorpus, Columns
from martwright.llm.count_min import KeyCounts, estimate_repeats
from martwright.llm.routing import DIRECT_SHARDS, MergedEntries, ShardQuery, Router
from martwright.llm.runtime import select_id_and_text
from martwright.llm.words import TokenisedTexts

_DUPLICATE_FLAGS_SCHEMA = pa.schema(
    {"block": pa.int64(), "repeats": pa.binary(), "originals": pa.binary()}
)
_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "kept": pa.string(),
    }
)


def remove_repeated_words(
    docs: DataFrame,
    window: int = 50,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = BLOCK_BYTES,
    direct_shards: int = DIRECT_SHARDS,
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller id.

    Returns one row per input row with ``doc_id``, ``n_words``, ``n_removed`` and ``kept`` (the
    remaining words, joined by single spaces). Words are split on ASCII whitespace and compared
    without normalisation. Windows are matched against the original input, by shard plus 96 more
    hash bits, so the probability of any collision in 100 TB is below one in a billion.

    Null or empty texts have no words, and texts shorter than a window lose none. Long texts are not
    truncated. Duplicates within a text, or between rows with the same id, are kept. Null ids sort
    last. Other columns are ignored, and empty input produces an empty result.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    corpus = BlockedCorpus(
        select_id_and_text(docs, id_column, text_column), block_bytes
    )
    router = Router(corpus.count, direct_shards)
    estimates = estimate_repeats(
        corpus, router, lambda block: _Windows(block, window).counted()
    )
    query = ShardQuery(
        {"checks": np.uint64, "ranks": np.int64},
        _is_later_occurrence,
        _merge_by_min_rank,
    )
    candidate_schema = query.schema("windows", "copied")
    candidates = corpus.revisit(
        estimates, partial(_emit_candidates, window, router), candidate_schema
    )
    duplicate_flags = router.ask(
        candidates, query, _emit_duplicate_flags, _DUPLICATE_FLAGS_SCHEMA
    )
    return corpus.revisit(
        duplicate_flags, partial(_drop_duplicate_words, window), _RESULT_SCHEMA
    )


class _Windows:
    """All sliding word windows of a block in text order, each with two independent hashes."""

    def __init__(self, block: Block, width: int):
        self.width = width
        self.words = TokenisedTexts.split(block.texts)
        window_counts = np.maximum(np.diff(self.words.offsets) - width + 1, 0)
        self.starts = concat_ranges(self.words.offsets[:-1], window_counts)
        self.documents = row_indices(counts_to_offsets(window_counts))
        self.ranks = block.ranks[self.documents]
        self.keys = window_hashes(self.words.hashes(), width)[self.starts]

    def checks(self) -> np.ndarray:
        return window_hashes(self.words.hashes(seed=1), self.width)[self.starts]

    def counted(self) -> KeyCounts:
        return KeyCounts(self.keys, self.documents)


def _group_by_fingerprint(
    keys: np.ndarray, checks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a stable sort order by key that groups equal fingerprints, and the group offsets."""
    order = np.argsort(keys, kind="stable")
    offsets = run_offsets(keys[order], checks[order])
    if len(offsets) != len(run_offsets(keys[order])):
        order = np.lexsort((checks, keys))
        offsets = run_offsets(keys[order], checks[order])
    return order, offsets


def _emit_candidates(
    width: int, router: Router, block: Block, estimates: pa.Table
) -> Iterator[Columns]:
    """Emit the block's first occurrence of each window that the sketch flags as repeated.

    It represents all occurrences in the block. ``copied`` is set if any is in a later document.
    """
    windows = _Windows(block, width)
    candidate_idx = np.flatnonzero(windows.counted().repeated(estimates))
    checks = windows.checks()
    order, offsets = _group_by_fingerprint(
        windows.keys[candidate_idx], checks[candidate_idx]
    )
    first_idx = candidate_idx[order[offsets[:-1]]]
    last_idx = candidate_idx[order[offsets[1:] - 1]]
    yield router.send(
        block.number,
        windows.keys[first_idx],
        checks=checks[first_idx],
        ranks=windows.ranks[first_idx],
        windows=first_idx.astype(np.uint32),
        copied=windows.ranks[last_idx] > windows.ranks[first_idx],
    )


def _merge_by_min_rank(
    keys: np.ndarray, checks: np.ndarray, ranks: np.ndarray
) -> MergedEntries:
    """Reduce equal windows to their minimum rank and flag occurrences with a higher rank."""
    order, offsets = _group_by_fingerprint(keys, checks)
    first_idx = order[offsets[:-1]]
    group_ids = np.empty(len(keys), np.int64)
    group_ids[order] = row_indices(offsets)
    min_ranks = np.minimum.reduceat(ranks[order], offsets[:-1])
    values = {"checks": checks[first_idx], "ranks": min_ranks}
    return MergedEntries(
        keys[first_idx], values, group_ids, ranks > min_ranks[group_ids]
    )


def _is_later_occurrence(
    addresses: np.ndarray, checks: np.ndarray, ranks: np.ndarray
) -> np.ndarray:
    # Use the wider hash as the primary sort key so that a single sort is enough.
    return _merge_by_min_rank(checks, addresses, ranks).flagged


def _emit_duplicate_flags(
    candidates: pa.Table, is_later: np.ndarray, rows: np.ndarray
) -> Iterator[Columns]:
    """Emit each block's duplicate windows (``repeats``) and the ``originals`` copied within it."""
    window_idx = unpack_binary(candidates["windows"], np.uint32)[0]
    is_original = unpack_binary(candidates["copied"], bool)[0] & ~is_later
    yield {
        "block": candidates["block"].to_numpy(),
        "repeats": pack_binary(window_idx[is_later], counts_to_offsets(is_later)[rows]),
        "originals": pack_binary(
            window_idx[is_original], counts_to_offsets(is_original)[rows]
        ),
    }


def _drop_duplicate_words(
    width: int, block: Block, verdicts: pa.Table
) -> Iterator[Columns]:
    """Propagate first-occurrence flags to the rest of the block and drop the duplicate words."""
    windows = _Windows(block, width)
    duplicates, originals = (
        unpack_binary(verdicts[name], np.uint32)[0] for name in ("repeats", "originals")
    )
    flagged_keys = pa.array(windows.keys[np.concatenate([duplicates, originals])])
    matched_idx = np.flatnonzero(pc.is_in(windows.keys, flagged_keys))
    order, offsets = _group_by_fingerprint(
        windows.keys[matched_idx], windows.checks()[matched_idx]
    )
    sorted_idx = matched_idx[order]
    first_idx = sorted_idx[offsets[:-1]][row_indices(offsets)]
    is_duplicate = np.isin(first_idx, duplicates) | (
        windows.ranks[sorted_idx] > windows.ranks[first_idx]
    )
    starts = windows.starts[sorted_idx[is_duplicate]]
    words = windows.words
    remaining_words = words.where(
        ~interval_mask(starts, starts + width, len(words.codes))
    )
    yield {
        "doc_id": block.ids,
        "n_words": np.diff(words.offsets),
        "n_removed": np.diff(words.offsets - remaining_words.offsets),
        "kept": remaining_words.joined(),
    }
