"""Shuffle equal keys from all blocks to the same shard and return a flag for each key.

The key space is partitioned into as many shards as there are blocks, and each block packs its keys
into one row per shard. With millions of blocks, each row would hold a single key, and a hot key
present in every block would send millions of rows to one task. Above ``DIRECT_SHARDS`` the shuffle
therefore uses two hops. Each *relay* handles sqrt(n) of the n blocks and shards: it merges
duplicate keys, repacks them, and routes the shards' responses back.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.llm.arrays import pack_binary, run_offsets, unpack_binary
from martwright.llm.blocks import Columns, apply_per_cogroup, apply_per_group

# Up to this limit, rows hold about 30 keys or more and a second hop would cost more than it saves.
DIRECT_SHARDS = 1 << 15

FLAGS_SCHEMA = pa.schema(
    {"block": pa.int64(), "shard": pa.int64(), "flags": pa.binary()}
)

ReplyHandler = Callable[[pa.Table, np.ndarray, np.ndarray], Iterable[Columns]]


@dataclass(frozen=True)
class MergedEntries:
    """A relay's deduplicated entries, sorted by key and independent of input order.

    Input entry ``i`` maps to merged entry ``places[i]``. If ``flagged[i]`` is set, the relay flags
    that input entry regardless of the shard's response.
    """

    keys: np.ndarray
    values: Mapping[str, np.ndarray]
    places: np.ndarray
    flagged: np.ndarray


@dataclass(frozen=True)
class ShardQuery:
    """A query's per-key payload (``values``), shard step (``judge``) and relay step (``merge``).

    Both functions take the keys followed by the values. A shard receives only the low 32 bits of
    each key, since the high 32 bits select the shard.
    """

    values: Mapping[str, DTypeLike]
    judge: Callable[..., np.ndarray]
    merge: Callable[..., MergedEntries]

    def schema(self, *reply_columns: str) -> pa.Schema:
        """Return the message schema. Relays keep ``reply_columns`` rather than forwarding them."""
        binary_fields = dict.fromkeys(
            ["keys", *self.values, *reply_columns], pa.binary()
        )
        return pa.schema({"block": pa.int64(), "shard": pa.int64(), **binary_fields})

    def read(
        self, messages: pa.Table, key_type: DTypeLike
    ) -> tuple[list[np.ndarray], np.ndarray]:
        """Unpack messages into key and value arrays, plus each message's offset into them."""
        keys, offsets = unpack_binary(messages["keys"], key_type)
        values = [
            unpack_binary(messages[name], dtype)[0]
            for name, dtype in self.values.items()
        ]
        return [keys, *values], offsets


class Router:
    """Routes messages from ``num_blocks`` blocks to the same number of shards, and replies back."""

    def __init__(self, num_blocks: int, direct_shards: int = DIRECT_SHARDS):
        self.shards = num_blocks
        self.is_direct = num_blocks <= direct_shards
        self.fan_out = num_blocks if self.is_direct else math.isqrt(num_blocks - 1) + 1

    def send(self, block: int, keys: np.ndarray, **values: np.ndarray) -> Columns:
        """Build a block's messages from its 64-bit ``keys``, which must be in ascending order."""
        message_keys = keys.astype(np.uint32) if self.is_direct else keys
        return _pack_by_shard(
            block, keys, self.fan_out, {"keys": message_keys, **values}
        )

    def ask(
        self,
        messages: DataFrame,
        query: ShardQuery,
        reply_handler: ReplyHandler,
        schema: pa.Schema,
    ) -> DataFrame:
        """Run ``query`` and apply ``reply_handler`` to each group's messages, flags and offsets."""
        if self.is_direct:
            return _evaluate_on_shards(messages, query, reply_handler, schema)

        def forward_to_shards(relay_messages: pa.Table) -> Iterator[Columns]:
            merged = query.merge(*query.read(relay_messages, np.uint64)[0])
            columns = {"keys": merged.keys.astype(np.uint32), **merged.values}
            yield _pack_by_shard(
                relay_messages["relay"][0].as_py(), merged.keys, self.shards, columns
            )

        def reply_to_blocks(
            relay_messages: pa.Table, responses: pa.Table
        ) -> Iterable[Columns]:
            entries, offsets = query.read(relay_messages, np.uint64)
            merged = query.merge(*entries)
            return reply_handler(
                relay_messages,
                merged.flagged | read_flags(responses)[merged.places],
                offsets,
            )

        relay_id = F.col("block") - F.col("block") % self.fan_out + F.col("shard")
        relayed_df = messages.withColumn("relay", relay_id).repartition("relay")
        forwarded_df = apply_per_group(
            relayed_df, "relay", forward_to_shards, query.schema()
        )
        flags_df = _evaluate_on_shards(
            forwarded_df, query, write_flags, FLAGS_SCHEMA
        ).withColumnRenamed("block", "relay")
        return apply_per_cogroup(relayed_df, flags_df, "relay", reply_to_blocks, schema)


def write_flags(
    messages: pa.Table, flags: np.ndarray, offsets: np.ndarray
) -> Iterator[Columns]:
    """Pack each message's flags into a reply addressed to its sender."""
    senders = {name: messages[name].to_numpy() for name in ("block", "shard")}
    yield {**senders, "flags": pack_binary(flags, offsets)}


def read_flags(responses: pa.Table) -> np.ndarray:
    """Unpack the flags for one sender, in key order."""
    return unpack_binary(responses.sort_by("shard")["flags"], bool)[0]


def _evaluate_on_shards(
    messages: DataFrame,
    query: ShardQuery,
    reply_handler: ReplyHandler,
    schema: pa.Schema,
) -> DataFrame:
    def evaluate_shard(shard_messages: pa.Table) -> Iterable[Columns]:
        entries, offsets = query.read(shard_messages, np.uint32)
        return reply_handler(shard_messages, query.judge(*entries), offsets)

    return apply_per_group(messages, "shard", evaluate_shard, schema)


def _pack_by_shard(
    sender_id: int, keys: np.ndarray, num_shards: int, columns: Columns
) -> Columns:
    """Pack columns into one row per shard, partitioning on the high 32 bits of sorted ``keys``."""
    shard_ids = (
        (keys >> np.uint64(32)) * np.uint64(num_shards) >> np.uint64(32)
    ).astype(np.int64)
    offsets = run_offsets(shard_ids)
    return {
        "block": np.full(len(offsets) - 1, sender_id),
        "shard": shard_ids[offsets[:-1]],
        **{name: pack_binary(values, offsets) for name, values in columns.items()},
    }
