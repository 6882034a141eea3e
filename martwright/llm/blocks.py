"""Partition a corpus into blocks for multi-pass processing, with messages sent between passes.

A block holds a few megabytes of whole documents. Block membership and row order depend only on the
row values, so a retried task sees the same block. Messages can therefore reference a position
within a block instead of carrying ids or text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from martwright.llm.runtime import choose_group_count, release_memory

BLOCK_BYTES = 6 << 20
# Per-row overhead added to the text size, so that blocks of empty texts are also bounded.
ROW_BYTES = 32

Columns = Mapping[str, Any]


@dataclass(frozen=True)
class Block:
    """The documents in one block, sorted by id with nulls last."""

    number: int
    ids: pa.Array
    texts: pa.Array

    @classmethod
    def of(cls, table: pa.Table) -> Block:
        """Build a block from an Arrow table, sorting its rows deterministically."""
        table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        texts = table["text"].fill_null("").combine_chunks()
        return cls(table["block"][0].as_py(), table["doc_id"].combine_chunks(), texts)

    @property
    def ranks(self) -> np.ndarray:
        """Document ids as numeric sort keys, with null ids sorting last."""
        return self.ids.fill_null(np.iinfo(np.int64).max).to_numpy()


class BlockedCorpus:
    """Rows of ``doc_id`` and ``text``, hash-partitioned into ``count`` blocks.

    Passes within the same query reuse a single shuffle of the texts.
    """

    def __init__(self, docs: DataFrame, block_bytes: int = BLOCK_BYTES):
        row_size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + ROW_BYTES
        total_bytes = docs.agg(F.sum(row_size)).first()[0] or 0
        self.count = choose_group_count(docs.sparkSession, total_bytes, block_bytes)
        block_id = F.pmod(F.xxhash64("doc_id", "text"), F.lit(self.count))
        self._rows = docs.withColumn("block", block_id).repartition("block")

    def visit(
        self, func: Callable[[Block], Iterable[Columns]], schema: pa.Schema
    ) -> DataFrame:
        """Apply ``func`` to each block and return the rows it yields."""
        return apply_per_group(
            self._rows, "block", lambda table: func(Block.of(table)), schema
        )

    def revisit(
        self,
        messages_df: DataFrame,
        func: Callable[[Block, pa.Table], Iterable[Columns]],
        schema: pa.Schema,
    ) -> DataFrame:
        """Like :meth:`visit`, but ``func`` also receives the messages cogrouped on ``block``."""
        return apply_per_cogroup(
            self._rows,
            messages_df,
            "block",
            lambda table, messages: func(Block.of(table), messages),
            schema,
        )


def apply_per_group(
    df: DataFrame,
    key: str,
    func: Callable[[pa.Table], Iterable[Columns]],
    schema: pa.Schema,
) -> DataFrame:
    """Apply ``func`` to each group and return its output rows. The caller must bound group size."""
    return df.groupBy(key).applyInArrow(
        lambda group: _table(func(group), schema), from_arrow_schema(schema)
    )


def apply_per_cogroup(
    left_df: DataFrame,
    right_df: DataFrame,
    key: str,
    func: Callable[[pa.Table, pa.Table], Iterable[Columns]],
    schema: pa.Schema,
) -> DataFrame:
    """Like :func:`apply_per_group`, but cogroup on ``key`` and pass both sides to ``func``."""
    cogrouped = left_df.groupBy(key).cogroup(right_df.groupBy(key))
    return cogrouped.applyInArrow(
        lambda left, right: _table(func(left, right), schema), from_arrow_schema(schema)
    )


def _table(batches: Iterable[Columns], schema: pa.Schema) -> pa.Table:
    table = pa.Table.from_batches(
        [pa.record_batch(batch, schema=schema) for batch in batches], schema
    )
    release_memory()
    return table
