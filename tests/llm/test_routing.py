"""Test that equal keys are routed to the same shard, both directly and through relays."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from martwright.llm.routing import (
    FLAGS_SCHEMA,
    MergedEntries,
    ShardQuery,
    Router,
    read_flags,
    write_flags,
)
from martwright.llm.runtime import prepare_workers

BLOCKS = 90


@pytest.mark.parametrize(
    ("direct_shards", "most_copies"), [(BLOCKS, BLOCKS), (BLOCKS - 1, 9)]
)
def test_every_key_gets_a_response_and_relays_preaggregate_hot_keys(
    spark, direct_shards, most_copies
):
    def flag_duplicates(addresses: np.ndarray, counts: np.ndarray) -> np.ndarray:
        _, inverse, occurrences = np.unique(
            addresses, return_inverse=True, return_counts=True
        )
        if occurrences.max() > most_copies:
            raise ValueError("a shard got too many copies of one key")
        return np.bincount(inverse, counts)[inverse] > 1

    def merge_counts(keys: np.ndarray, counts: np.ndarray) -> MergedEntries:
        unique_keys, inverse = np.unique(keys, return_inverse=True)
        return MergedEntries(
            unique_keys, {"counts": np.bincount(inverse, counts)}, inverse, counts > 1
        )

    rng = np.random.default_rng(0)
    key_pool = rng.integers(0, 2**64, 3000, np.uint64)
    blocks = [np.union1d(key_pool[:1], rng.choice(key_pool, 30)) for _ in range(BLOCKS)]
    router = Router(BLOCKS, direct_shards)
    query = ShardQuery({"counts": float}, flag_duplicates, merge_counts)
    requests = (
        router.send(block_id, keys, counts=np.ones(len(keys)))
        for block_id, keys in enumerate(blocks)
    )
    messages = pa.concat_tables(
        pa.table(rows, schema=query.schema()) for rows in requests
    )
    prepare_workers(spark)
    responses = router.ask(
        spark.createDataFrame(messages), query, write_flags, FLAGS_SCHEMA
    ).toArrow()

    key_counts = Counter(np.concatenate(blocks).tolist())
    for block_id, keys in enumerate(blocks):
        flags = read_flags(responses.filter(pc.field("block") == block_id))
        assert flags.tolist() == [key_counts[key] > 1 for key in keys.tolist()]


def test_batches_many_keys_per_row_with_millions_of_blocks():
    keys = np.sort(np.random.default_rng(0).integers(0, 2**64, 1_000_000, np.uint64))
    assert len(Router(17_000_000).send(0, keys)["keys"]) < len(keys) / 200
