"""Compact a bronze table by removing superseded rows that no longer affect downstream tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from martwright.operators.aggregates import summarise
from martwright.operators.versions import get_latest_by_key
from martwright.plans.dataset import (
    BATCH_COLUMNS,
    LOAD_METADATA_COLUMNS,
    Dataset,
    batch_name,
    loaded_before,
)
from martwright.plans.marketplace import ITEMS
from martwright.session import checkpoint
from martwright.sources.files import Location
from martwright.sources.lake import Lake


def survivors(dataset: Dataset, bronze: DataFrame, before: str) -> DataFrame:
    """Return the rows to retain from before the cutoff: invalid rows and each key's latest row."""
    screened = dataset.screen(bronze)
    is_before_cutoff = loaded_before(before)
    valid_df = dataset.accept(screened, keep=["raw"])
    latest_df = get_latest_by_key(
        valid_df, dataset.key, [*dataset.version_order, "raw", "source_file"]
    )
    bronze_columns = ["raw.*", *LOAD_METADATA_COLUMNS]
    invalid_df = screened.where("NOT valid")
    return (
        latest_df.where(is_before_cutoff)
        .select(*bronze_columns)
        .unionByName(invalid_df.where(is_before_cutoff).select(*bronze_columns))
    )


def count_rows_per_batch(bronze: DataFrame, count_column: str) -> DataFrame:
    """Return the row count of each batch in ``count_column``."""
    return summarise(bronze, BATCH_COLUMNS, **{count_column: "count(*)"})


def compact(lake: Lake, dataset: Dataset, before: str) -> None:
    """Remove superseded rows from the batches loaded before a cutoff date (yyyy-MM-dd).

    The silver, quarantine and rejected outputs are unaffected. Retained rows are fully written to
    a staging directory before their batch partitions are overwritten. If the overwrite is
    interrupted, the next call resumes from the staged data, so no rows are lost.
    """
    table_dir = lake.location(dataset.bronze)
    if dataset.averaged:
        raise ValueError(f"every valid row of {dataset.name} counts towards a mean")
    if (table_dir / "_spark_metadata").exists():
        raise ValueError(
            f"{table_dir} belongs to a stream, whose log names each of its files"
        )

    finish_compaction(lake, dataset)
    journal = _get_journal_location(lake, dataset)
    bronze = lake.read(dataset.bronze)
    staging = Lake(lake.spark, f"{journal}-{uuid.uuid4().hex}")
    staging.replace(
        dataset.bronze,
        survivors(dataset, bronze, before).hint("rebalance", *BATCH_COLUMNS),
    )
    row_counts = count_rows_per_batch(
        bronze.where(loaded_before(before)), "stored"
    ).join(
        count_rows_per_batch(staging.read(dataset.bronze), "staying"),
        list(BATCH_COLUMNS),
        "left",
    )
    batches_to_rewrite = (
        row_counts.where("NOT stored <=> staying")
        .select(batch_name(), "staying")
        .collect()
    )
    if batches_to_rewrite:
        journal.write_json(
            {"survivors": staging.root.uri, "staying": dict(batches_to_rewrite)}
        )
        finish_compaction(lake, dataset)
    staging.root.discard()


def finish_compaction(lake: Lake, dataset: Dataset) -> None:
    """Commit any pending compaction by overwriting the affected batches with the staged rows."""
    journal = _get_journal_location(lake, dataset)
    if not journal.exists() or not (plan := journal.read_json()):
        return
    staging = Lake(lake.spark, plan["survivors"])
    retained_df = staging.read(dataset.bronze, batch_name().isin(*plan["staying"]))
    empty_partitions = [
        batch.split("/")
        for batch, retained_count in plan["staying"].items()
        if not retained_count
    ]
    lake.replace_partitions(dataset.bronze, retained_df, "compaction", empty_partitions)
    journal.write_json(None)


def _get_journal_location(lake: Lake, dataset: Dataset) -> Location:
    return lake.root / f"_{dataset.bronze.name}.compaction"


def bronze_compaction(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    before: str = "2023-12-01",
) -> DataFrame:
    """Compact the bronze items in ``out_dir``; return row counts per batch before and after.

    If ``out_dir`` has no bronze items yet, they are first copied there from ``data_dir``.
    """
    lake = Lake(spark, out_dir)
    if not lake.has(ITEMS.bronze):
        items = Lake(spark, data_dir).read(ITEMS.bronze)
        lake.replace(ITEMS.bronze, items.hint("rebalance", *BATCH_COLUMNS))
    finish_compaction(lake, ITEMS)
    counts_before = checkpoint(
        count_rows_per_batch(lake.read(ITEMS.bronze), "rows_before")
    )
    compact(lake, ITEMS, before)
    counts_after = count_rows_per_batch(lake.read(ITEMS.bronze), "rows_after")
    return counts_before.join(counts_after, list(BATCH_COLUMNS), "left").fillna(
        {"rows_after": 0}
    )
