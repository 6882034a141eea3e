"""Find the bronze batches that have not yet been merged into a target table."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from martwright.operators.joins import union_by_name
from martwright.plans.dataset import BATCH_COLUMNS, Dataset, loaded_before
from martwright.plans.marketplace import PURCHASED_AT
from martwright.sources.lake import Lake
from martwright.sources.versioned import VersionedTable, month_partition_sql

BATCH_SCHEMA = "ingestion_date date, batch_id bigint"

# Partition merge targets by month. IDs are random, so every batch would touch every hash bucket,
# whereas most corrections affect recent months.
LOAD_MONTH = month_partition_sql("ingestion_date")
PURCHASE_MONTH = month_partition_sql(PURCHASED_AT)


@dataclass(frozen=True)
class PendingMerge:
    """A pending merge into a versioned table.

    Attributes:
        batches: the filter that selects the bronze rows to merge.
        merged: the date and ID of every merged batch, including those in this merge. Stored as
            the version's note, so it is committed atomically with the rows.
    """

    version: int
    batches: Column
    merged: list[tuple[str, int]]


def _build_high_watermark_filter(batches: Sequence[tuple[str, int]]) -> Column:
    if not batches:
        return F.lit(False)
    ingestion_date, batch_id = max(batches)
    return loaded_before(ingestion_date) | F.expr(
        f"ingestion_date = DATE '{ingestion_date}' AND batch_id <= {batch_id}"
    )


def pending_merges(
    table: VersionedTable,
    source: Lake,
    datasets: Sequence[Dataset],
    first_load_before: str | None,
) -> Iterator[PendingMerge]:
    """Yield a pending merge for each unmerged batch of ``datasets``, oldest first.

    A new table starts with one initial load of the batches before ``first_load_before``, or of all
    batches if that is ``None``.
    """
    batches_df = union_by_name(
        source.read(dataset.bronze).select(*BATCH_COLUMNS) for dataset in datasets
    ).distinct()
    batches = sorted(
        (ingestion_date.isoformat(), batch_id)
        for ingestion_date, batch_id in batches_df.collect()
    )
    if table.version < 0:
        initial_batches = [
            batch
            for batch in batches
            if first_load_before is None or batch[0] < first_load_before
        ]
        yield PendingMerge(
            0, _build_high_watermark_filter(initial_batches), initial_batches
        )
    merged_batches = [tuple(batch) for batch in table.note]
    for ingestion_date, batch_id in sorted(set(batches) - set(merged_batches)):
        merged_batches = [*merged_batches, (ingestion_date, batch_id)]
        batch_filter = F.expr(
            f"ingestion_date = DATE '{ingestion_date}' AND batch_id = {batch_id}"
        )
        yield PendingMerge(table.version + 1, batch_filter, merged_batches)
