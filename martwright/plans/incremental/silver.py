"""Incrementally maintain any dataset's silver table without rereading earlier bronze batches."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame

from martwright.operators.aggregates import summarise
from martwright.plans.dataset import Dataset
from martwright.plans.incremental.batches import BATCH_SCHEMA, LOAD_MONTH
from martwright.sources.lake import Lake
from martwright.sources.versioned import VersionedTable


class IncrementalSilverTable:
    """A silver table that stores the state needed for incremental merges.

    Deduplicated rows keep their batch metadata and are only replaced by a later version, so rows
    may arrive out of order. Averaged rows keep their sums and count (``points``), which avoids
    the drift caused by merging averages directly.
    """

    def __init__(self, lake: Lake, dataset: Dataset, partition: str = LOAD_MONTH):
        self.dataset = dataset
        agg_schema = ", ".join(
            [*(f"{name}_sum double" for name in dataset.averaged), "points bigint"]
        )
        self.table = VersionedTable(
            lake,
            dataset.silver_name,
            f"{dataset.silver.schema}, {agg_schema if dataset.averaged else BATCH_SCHEMA}",
            dataset.key,
            None if dataset.averaged else partition,
        )

    def merge(self, version: int, bronze: DataFrame, note: Any = None) -> None:
        """Merge new bronze rows, which must not have been merged in an earlier version."""
        self.table.merge(version, self._entries(bronze), self._combine, note)

    def rebuild(self, version: int, bronze: DataFrame, note: Any = None) -> None:
        """Rebuild the table from the full bronze data."""
        self.table.replace(version, self._combine(self._entries(bronze)), note)

    def _entries(self, bronze: DataFrame) -> DataFrame:
        sum_exprs = (f"{name} AS {name}_sum" for name in self.dataset.averaged)
        return self.dataset.valid_rows(bronze).selectExpr(
            "*", *sum_exprs, "1 AS points"
        )

    def _combine(self, df: DataFrame) -> DataFrame:
        if not (avg_columns := self.dataset.averaged):
            return self.dataset.latest(df)
        sum_exprs = {f"{name}_sum": f"sum({name}_sum)" for name in avg_columns}
        avg_exprs = {name: f"sum({name}_sum) / sum(points)" for name in avg_columns}
        return summarise(
            df, self.dataset.key, **avg_exprs, **sum_exprs, points="sum(points)"
        )
