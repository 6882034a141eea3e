"""A count-min sketch (Cormode and Muthukrishnan, 2005), sharded to avoid saturation.

A fixed-size sketch saturates as the corpus grows, and a growing one cannot be broadcast. The key
space is therefore partitioned into as many shards as there are blocks. Each block sends every shard
its part of the block's sketch as sparse entries: a 32-bit address for a key's counters, and the
count to add. The shard merges these entries into dense counters and returns one flag per entry.
Estimates never undercount. Each block or relay sends a key only once, even if it is a hot key.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from martwright.llm.arrays import combine_hashes, counts_to_offsets, run_offsets
from martwright.llm.blocks import Block, BlockedCorpus, Columns
from martwright.llm.routing import (
    FLAGS_SCHEMA,
    MergedEntries,
    ShardQuery,
    Router,
    read_flags,
    write_flags,
)

# These settings give a false positive rate of about 1% or less for keys that occur once.
SKETCH_DEPTH = 3
COUNTERS_PER_ENTRY = 4


class KeyCounts:
    """A block's distinct 64-bit ``keys`` in ascending order, with their occurrences."""

    def __init__(self, keys: np.ndarray, documents: np.ndarray):
        self._order = np.argsort(keys, kind="stable")
        sorted_keys = keys[self._order]
        self._offsets = run_offsets(sorted_keys)
        self._documents = documents
        self.keys = sorted_keys[self._offsets[:-1]]

    def document_counts(self) -> np.ndarray:
        """Return the document frequency of each key."""
        is_new_document = np.diff(self._documents[self._order], prepend=-1) != 0
        is_new_document[self._offsets[:-1]] = True
        return np.diff(counts_to_offsets(is_new_document)[self._offsets])

    def repeated(self, responses: pa.Table) -> np.ndarray:
        """Return a mask, in input order, of the occurrences flagged by :func:`estimate_repeats`."""
        mask = np.empty(len(self._order), bool)
        mask[self._order] = np.repeat(read_flags(responses), np.diff(self._offsets))
        return mask


def estimate_repeats(
    corpus: BlockedCorpus, router: Router, count_keys: Callable[[Block], KeyCounts]
) -> DataFrame:
    """Return messages flagging which of each block's keys may occur in two or more documents."""
    query = ShardQuery({"counts": np.uint8}, _may_be_repeated, _add_up)

    def sketch_block(block: Block) -> Iterator[Columns]:
        key_counts = count_keys(block)
        yield router.send(
            block.number,
            key_counts.keys,
            counts=_clamp_to_uint8(key_counts.document_counts()),
        )

    return router.ask(
        corpus.visit(sketch_block, query.schema()), query, write_flags, FLAGS_SCHEMA
    )


def estimate_counts(addresses: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Add all entries to one sketch and return each entry's estimated count."""
    width_bits = (COUNTERS_PER_ENTRY * len(addresses)).bit_length()
    addresses = addresses.astype(np.uint64)
    counts = counts.astype(np.uint32)
    estimates = np.full(len(addresses), np.iinfo(np.uint32).max, np.uint32)
    for row in range(SKETCH_DEPTH):
        buckets = (
            combine_hashes(addresses, np.uint64(row)) >> np.uint64(64 - width_bits)
        ).view(np.int64)
        counters = np.zeros(1 << width_bits, np.uint32)
        np.add.at(counters, buckets, counts)
        np.minimum(estimates, counters[buckets], out=estimates)
    return estimates


def _may_be_repeated(addresses: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return estimate_counts(addresses, counts) > 1


def _add_up(keys: np.ndarray, counts: np.ndarray) -> MergedEntries:
    distinct_keys, inverse = np.unique(keys, return_inverse=True)
    sums = np.bincount(inverse, counts)
    return MergedEntries(
        distinct_keys, {"counts": _clamp_to_uint8(sums)}, inverse, sums[inverse] > 1
    )


def _clamp_to_uint8(counts: np.ndarray) -> np.ndarray:
    return np.minimum(counts, np.iinfo(np.uint8).max).astype(np.uint8)
