"""Incrementally update mean coordinates per zip prefix without rereading earlier batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martwright.plans.incremental.batches import pending_merges
from martwright.plans.incremental.silver import IncrementalSilverTable
from martwright.plans.marketplace import GEOLOCATION
from martwright.sources.lake import Lake


def merge_geolocation_means(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    first_load_before: str | None = "2023-12-01",
) -> DataFrame:
    """Merge each new batch into the stored sums exactly once; return the means and point counts."""
    source = Lake(spark, data_dir)
    target = Lake(spark, out_dir)
    means = IncrementalSilverTable(target.within("merged_geolocation"), GEOLOCATION)
    for merge in pending_merges(means.table, source, [GEOLOCATION], first_load_before):
        means.merge(
            merge.version, source.read(GEOLOCATION.bronze, merge.batches), merge.merged
        )
    target.serve(GEOLOCATION.silver, means.table.folder)
    return means.table.read().select(*GEOLOCATION.silver.types, "points")
