"""Rebuild silver tables from all bronze batches and reconcile row counts.

Each job reads from ``data_dir``, writes to ``out_dir`` (a new shared directory by default) and
returns the written table.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from martwright.operators.screening import QUARANTINED, REJECTED, get_invalid_rows
from martwright.plans import marketplace
from martwright.plans.dataset import LOAD_METADATA_COLUMNS, Dataset
from martwright.session import cached, run_concurrently
from martwright.sources.lake import Lake

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RowCounts:
    """Row counts by outcome for a silver job."""

    read: int
    quarantined: int
    rejected: int
    kept: int

    @property
    def dropped(self) -> int:
        """Number of input rows not written to silver, for any reason."""
        return self.read - self.kept

    @property
    def superseded(self) -> int:
        """Number of valid rows dropped as duplicates or older versions, or aggregated into a mean."""
        return self.dropped - self.quarantined - self.rejected

    def __str__(self) -> str:
        return (
            f"read {self.read}, kept {self.kept}, dropped {self.dropped} "
            f"({self.quarantined} quarantined, {self.rejected} rejected, "
            f"{self.superseded} superseded)"
        )


def rebuild_silver(dataset: Dataset, source: Lake, target: Lake) -> RowCounts:
    """Overwrite a dataset's silver, quarantine and reject tables."""
    bronze = source.read(dataset.bronze)
    silver_count, invalid_counts, bronze_count = run_concurrently(
        source.spark,
        lambda: target.replace(dataset.silver, dataset.clean(bronze)),
        lambda: write_invalid_rows(dataset, bronze, target),
        bronze.count,
    )
    counts = RowCounts(
        bronze_count,
        invalid_counts.get(QUARANTINED, 0),
        invalid_counts.get(REJECTED, 0),
        silver_count,
    )
    log.info("%s: %s", dataset.silver_name, counts)
    return counts


def write_invalid_rows(
    dataset: Dataset, bronze: DataFrame, target: Lake
) -> dict[str, int]:
    """Write quarantined and rejected rows in a single scan and return the row count per route."""
    routes = dataset.refusing_routes
    if not routes:
        return {}
    with cached(_filter_invalid_rows(dataset, dataset.screen(bronze))) as invalid_rows:
        writes = [
            partial(store_route, dataset, invalid_rows, route, target)
            for route in routes
        ]
        return dict(zip(routes, run_concurrently(target.spark, *writes)))


def store_route(dataset: Dataset, screened: DataFrame, route: str, target: Lake) -> int:
    """Overwrite the quarantine or reject table for ``route`` and return its row count.

    If the route has no rows, no directory is created, but an existing table is truncated.
    """
    table = dataset.set_aside[route]
    df = get_invalid_rows(screened, route, LOAD_METADATA_COLUMNS)
    return target.replace(table, df) if target.has(table) or not df.isEmpty() else 0


def append_invalid_rows(
    dataset: Dataset,
    screened: DataFrame,
    target: Lake,
    batch_id: int,
    *,
    start_over: bool = False,
) -> None:
    """Idempotently append a batch's invalid rows to their tables using :meth:`Lake.append_once`."""

    def append_route(route: str) -> None:
        df = get_invalid_rows(invalid_rows, route, LOAD_METADATA_COLUMNS)
        target.append_once(
            dataset.set_aside[route], df, batch_id, start_over=start_over
        )

    with cached(_filter_invalid_rows(dataset, screened)) as invalid_rows:
        run_concurrently(
            target.spark,
            *[partial(append_route, route) for route in dataset.refusing_routes],
        )


def _filter_invalid_rows(dataset: Dataset, screened: DataFrame) -> DataFrame:
    return screened.where("NOT valid").drop(*dataset.columns)


def _rebuild_and_read(
    dataset: Dataset, spark: SparkSession, data_dir: str, out_dir: str | None
) -> DataFrame:
    target = Lake(spark, out_dir)
    rebuild_silver(dataset, Lake(spark, data_dir), target)
    return target.read(dataset.silver)


def silver_orders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the latest valid version of each order, flagging delivered orders with no delivery time."""
    return _rebuild_and_read(marketplace.ORDERS, spark, data_dir, out_dir)


def silver_customers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the current unique ID and address per ``customer_id``, normalising city and state case."""
    return _rebuild_and_read(marketplace.CUSTOMERS, spark, data_dir, out_dir)


def silver_items(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the latest valid version of each order item."""
    return _rebuild_and_read(marketplace.ITEMS, spark, data_dir, out_dir)


def silver_payments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the latest valid version of each payment."""
    return _rebuild_and_read(marketplace.PAYMENTS, spark, data_dir, out_dir)


def silver_reviews(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the latest valid version of each order review, including its full text."""
    return _rebuild_and_read(marketplace.REVIEWS, spark, data_dir, out_dir)


def silver_products(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each product's current catalogue entry, defaulting a missing category to ``unknown``."""
    return _rebuild_and_read(marketplace.PRODUCTS, spark, data_dir, out_dir)


def silver_sellers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each seller's current address, normalising city and state case."""
    return _rebuild_and_read(marketplace.SELLERS, spark, data_dir, out_dir)


def silver_geolocation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the mean of the valid coordinates per zip prefix, city and state."""
    return _rebuild_and_read(marketplace.GEOLOCATION, spark, data_dir, out_dir)


def clean_followups(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    time_format: str = marketplace.FOLLOWUPS.time_format,
) -> DataFrame:
    """Write the latest valid version of each help desk message, using that source's timestamp format."""
    followups = replace(marketplace.FOLLOWUPS, time_format=time_format)
    return _rebuild_and_read(followups, spark, data_dir, out_dir)
