"""Drills that verify failure recovery and idempotent reloads against real exports.

Each drill runs in a new shared directory and never modifies live tables.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from martwright.operators.aggregates import summarise
from martwright.operators.differences import changed_keys
from martwright.operators.joins import union_by_name
from martwright.plans.bronze.ingest import load_exports, restore_landing
from martwright.plans.dataset import Dataset
from martwright.plans.marketplace import DATASETS
from martwright.plans.runs.end_to_end import (
    LAYERS,
    identify_run,
    landed_files,
    run_stages,
    stages,
)
from martwright.plans.runs.journal import JobFailed, Stage
from martwright.plans.star.jobs import rebuild
from martwright.session import checkpoint, run_concurrently
from martwright.sources.lake import Lake, Table
from martwright.sources.landing import Landing

# Floating-point tolerance: means of the same values can differ depending on summation order.
MEAN_TOLERANCE = 1e-9


class InjectedFailure(RuntimeError):
    """Raised in place of running a job to simulate a failure during a drill."""


def inject_failure(pipeline: Sequence[Stage], job_name: str) -> list[Stage]:
    """Return a copy of the pipeline stages in which ``job_name`` always fails."""

    def raise_failure() -> None:
        raise InjectedFailure(f"drill stops at {job_name}")

    return [
        {**stage, job_name: raise_failure} if job_name in stage else stage
        for stage in pipeline
    ]


def end_to_end_resume(
    spark: SparkSession,
    data_dir: str,
    *,
    stops: Sequence[str] = ("bronze_order_payments", "fact_order_items"),
) -> DataFrame:
    """Fail a run at each job in ``stops``, resume it, and return the final row count per table."""
    lake = Lake(spark)
    input_files = landed_files(restore_landing(data_dir, lake))
    pipeline = stages(input_files, lake)
    run_id = identify_run(input_files)
    for job_name in stops:
        try:
            run_stages(lake, inject_failure(pipeline, job_name), run_id)
        except JobFailed as exc:
            if not isinstance(exc.__cause__, InjectedFailure):
                raise
    run_stages(lake, pipeline, run_id)
    return union_by_name(
        _count_table_rows(lake, layer, table)
        for layer, tables in LAYERS.items()
        for table in tables
    )


def _count_table_rows(lake: Lake, layer: str, table: Table) -> DataFrame:
    labels = {
        "layer": f"'{layer}'",
        "table_name": f"'{table.name.removeprefix('bronze_')}'",
    }
    return summarise(lake.read(table), **labels, row_count="count(*)")


def load_twice(
    landing: Landing, dataset: Dataset, lake: Lake, later_by: timedelta
) -> DataFrame:
    """Load a dataset's history, replay it as later batches, and count rows and changed keys."""
    load_exports(landing, dataset, lake)
    bronze_before = lake.read(dataset.bronze).count()
    silver_before = rebuild(lake, dataset.silver)
    baseline = checkpoint(lake.read(dataset.silver).drop("ingestion_timestamp"))

    load_exports(landing, dataset, lake, later_by)
    silver_after = rebuild(lake, dataset.silver)
    reloaded = lake.read(dataset.silver).drop("ingestion_timestamp")
    tolerances = dict.fromkeys(dataset.averaged, MEAN_TOLERANCE)
    return summarise(
        changed_keys(baseline, reloaded, dataset.key, tolerances),
        dataset=f"'{dataset.name}'",
        bronze_before=f"{bronze_before}L",
        bronze_after=f"{lake.read(dataset.bronze).count()}L",
        silver_before=f"{silver_before}L",
        silver_after=f"{silver_after}L",
        changed_keys="count(*)",
    )


def rerun_idempotent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archived history twice. Bronze should double while silver stays unchanged."""
    lake = Lake(spark)
    landing = restore_landing(data_dir, lake)
    export_times = [
        export_time
        for dataset in DATASETS
        for export_time in landing.exports(dataset.name)
    ]
    span = max(export_times) - min(export_times) if export_times else timedelta()
    time_offset = timedelta(days=span.days + 2)
    drills = [
        partial(load_twice, landing, dataset, lake, time_offset) for dataset in DATASETS
    ]
    return union_by_name(run_concurrently(spark, *drills))
