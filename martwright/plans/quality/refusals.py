"""Reports on bronze rows excluded from silver, by column, row, batch and dataset."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.dates import epoch, seconds_between
from martwright.operators.aggregates import summarise
from martwright.operators.joins import union_by_name
from martwright.operators.screening import (
    QUARANTINED,
    REASON_COLUMNS,
    REJECTED,
    get_invalid_rows,
)
from martwright.plans.dataset import BATCH_COLUMNS, LOAD_METADATA_COLUMNS, Dataset
from martwright.plans.marketplace import DATASETS, ORDERS
from martwright.plans.silver.jobs import store_route
from martwright.session import run_concurrently
from martwright.sources.lake import Lake


def profile_parsing(dataset: Dataset, bronze: DataFrame) -> DataFrame:
    """Compute null, parsed and failed value counts, plus min and max, for each typed column.

    Timestamps are reported as epoch seconds. All columns are profiled in a single pass.
    """

    def profile_column(name: str) -> Column:
        value = F.col(name)
        raw_count = F.count(f"raw.{name}")
        is_timestamp = dataset.types[name] == "timestamp_ntz"
        numeric_value = (
            seconds_between(epoch(), value) if is_timestamp else value
        ).cast("double")
        return F.struct(
            F.lit(name).alias("column_name"),
            (F.count("*") - raw_count).alias("null_values"),
            F.count(value).alias("parsed_values"),
            (raw_count - F.count(value)).alias("failed_values"),
            F.min(numeric_value).alias("min_value"),
            F.max(numeric_value).alias("max_value"),
        )

    profiles = dataset.screen(bronze).agg(
        F.array(*map(profile_column, dataset.parsers)).alias("columns")
    )
    return profiles.selectExpr(f"'{dataset.name}' AS dataset", "inline(columns)")


def cast_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null, parsed and failed counts and value ranges for every dataset's typed columns."""
    lake = Lake(spark, data_dir)
    return union_by_name(
        profile_parsing(d, lake.read(d.bronze)) for d in DATASETS if d.parsers
    )


def _store_and_list_route(route: str, source: Lake, target: Lake) -> DataFrame:
    """Write the rows assigned to ``route`` to one table per dataset and return their union."""

    def store_invalid_rows(dataset: Dataset) -> DataFrame:
        validated = dataset.screen(source.read(dataset.bronze))
        if store_route(dataset, validated, route, target):
            invalid_rows = target.read(dataset.set_aside[route])
        else:
            invalid_rows = get_invalid_rows(
                validated, route, LOAD_METADATA_COLUMNS
            ).limit(0)
        fields_sql = f"{dataset.fields} AS fields"
        return invalid_rows.selectExpr(
            f"'{dataset.name}' AS dataset",
            "batch_id",
            fields_sql,
            REASON_COLUMNS[route],
        )

    datasets = [dataset for dataset in DATASETS if route in dataset.refusing_routes]
    return union_by_name(
        run_concurrently(
            source.spark,
            *[partial(store_invalid_rows, dataset) for dataset in datasets],
        )
    )


def quarantine_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return the raw rows that fail parsing, with the columns that failed."""
    return _store_and_list_route(
        QUARANTINED, Lake(spark, data_dir), Lake(spark, out_dir)
    )


def rejected_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return the parsed rows that violate business rules, with the rules violated."""
    return _store_and_list_route(REJECTED, Lake(spark, data_dir), Lake(spark, out_dir))


def reconcile_row_counts(dataset: Dataset, bronze: DataFrame) -> DataFrame:
    """Count a dataset's quarantined, rejected, duplicate and final rows in a single scan.

    For each of the dataset's flags, a column of that name counts the final rows with the flag set.
    """
    validated = dataset.standardise(dataset.screen(bronze))
    latest_valid_sql = (
        f"max(struct({', '.join(dataset.version_order)})) FILTER (WHERE valid)"
    )
    counts_by_key = summarise(
        validated,
        dataset.key,
        quarantined=f"count_if(route = '{QUARANTINED}')",
        rejected=f"count_if(route = '{REJECTED}')",
        accepted="count_if(valid)",
        **{flag: f"({latest_valid_sql}).{flag}" for flag in dataset.flags},
    )
    return summarise(
        counts_by_key,
        dataset=f"'{dataset.name}'",
        initial_rows="sum(quarantined + rejected + accepted)",
        quarantined_rows="sum(quarantined)",
        rejected_rows="sum(rejected)",
        duplicate_rows="sum(accepted) - count_if(accepted > 0)",
        final_rows="count_if(accepted > 0)",
        **{flag: f"count_if({flag})" for flag in dataset.flags},
    ).fillna(0)


def silver_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each dataset's bronze row count into quarantined, rejected, duplicate and final."""
    lake = Lake(spark, data_dir)
    counts = union_by_name(
        reconcile_row_counts(dataset, lake.read(dataset.bronze)) for dataset in DATASETS
    )
    return counts.withColumnRenamed(
        "is_delivery_date_missing", "missing_delivery_dates"
    )


def count_invalid(dataset: Dataset, bronze: DataFrame) -> DataFrame:
    """Count a dataset's total and invalid rows per batch."""
    return summarise(
        dataset.screen(bronze),
        [F.lit(dataset.name).alias("dataset"), *BATCH_COLUMNS],
        row_count="count(*)",
        invalid_rows="count_if(NOT valid)",
    )


def flag_bad_batches(
    batches: DataFrame, max_invalid_percent: int = 10, baseline_factor: int = 3
) -> DataFrame:
    """Set ``alert`` on batches whose invalid rate exceeds both an absolute and a relative threshold.

    The rate must exceed ``max_invalid_percent`` and ``baseline_factor`` times the combined rate of
    the dataset's earlier batches. Rates are compared as exact fractions, so a batch exactly at a
    threshold does not trigger an alert.
    """
    prior_batches_window = (
        f"OVER (PARTITION BY dataset ORDER BY {', '.join(BATCH_COLUMNS)}"
        " ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    with_history = batches.selectExpr(
        "*",
        f"sum(row_count) {prior_batches_window} AS earlier_rows",
        f"sum(invalid_rows) {prior_batches_window} AS earlier_invalid",
    )
    exceeds_baseline = (
        "CAST(invalid_rows AS decimal(18)) * earlier_rows"
        f" > CAST({baseline_factor} * earlier_invalid AS decimal(18)) * row_count"
    )
    return with_history.selectExpr(
        *batches.columns,
        "invalid_rows / row_count AS invalid_share",
        "earlier_invalid / earlier_rows AS earlier_share",
        f"100 * invalid_rows > {max_invalid_percent} * row_count AND coalesce({exceeds_baseline}, true) AS alert",
    )


def batch_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each batch's invalid row rate and flag batches far above the historical baseline."""
    lake = Lake(spark, data_dir)
    return flag_bad_batches(
        union_by_name(count_invalid(d, lake.read(d.bronze)) for d in DATASETS)
    )


def find_stale_orders(bronze: DataFrame) -> DataFrame:
    """Return orders that are stale or missing in silver as their latest batch has no valid row."""
    order_batches = summarise(
        ORDERS.screen(bronze).where("order_id IS NOT NULL"),
        ["order_id", *BATCH_COLUMNS],
        row_count="count(*)",
        best=f"max(struct({', '.join(BATCH_COLUMNS)}, customer_id, order_status)) FILTER (WHERE valid)",
    )
    newer_invalid_batches = order_batches.selectExpr(
        "*", "max(best) OVER (PARTITION BY order_id) AS kept"
    ).where(
        "kept IS NULL OR (ingestion_date, batch_id) > (kept.ingestion_date, kept.batch_id)"
    )
    return summarise(
        newer_invalid_batches,
        ["order_id"],
        newest_batch_id="max_by(batch_id, (ingestion_date, batch_id))",
        kept_batch_id="max(kept.batch_id)",
        kept_status="max(kept.order_status)",
        refused_rows="sum(row_count)",
    )


def stale_order_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orders whose latest version failed validation, so silver is stale or lacks them."""
    return find_stale_orders(Lake(spark, data_dir).read(ORDERS.bronze))
