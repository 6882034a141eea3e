"""Jobs that load the star schema: one table, all eight, or a fact table's recent partitions.

Each job reads from ``data_dir``, writes to ``out_dir`` (a new shared directory by default) and
returns the stored data or a summary of it.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.dates import month_key
from martwright.operators.aggregates import summarise
from martwright.operators.joins import union_by_name, semi_join
from martwright.plans.dataset import loaded_before
from martwright.plans.marketplace import (
    CUSTOMERS,
    DATASETS,
    IS_DELIVERED,
    GEOLOCATION,
    ITEMS,
    ORDERS,
    PURCHASED_AT,
)
from martwright.plans.star import tables
from martwright.session import cached, run_concurrently, write_through
from martwright.sources.lake import Lake, Table, derive, publish

STAR_SOURCES = tuple(
    dataset.silver for dataset in DATASETS if dataset is not GEOLOCATION
)

# Silver tables that feed multiple star schema tables.
SHARED_SOURCES = (ORDERS.silver, CUSTOMERS.silver)

# The column summed to produce each table's control total.
CONTROL_TOTALS = {
    tables.FACT_ORDER_ITEMS: "price",
    tables.FACT_ORDERS: "payment_value",
    tables.DIM_DELIVERY: "delivery_days",
    tables.DIM_REVIEWS: "review_score",
}


def materialize_facts(lake: Lake) -> Lake:
    """Materialize both fact tables, unless already stored, for jobs that read them repeatedly."""
    return lake.pin(*SHARED_SOURCES).pin(tables.FACT_ORDER_ITEMS, tables.FACT_ORDERS)


def rebuild(lake: Lake, table: Table) -> int:
    """Rebuild a table from its stored upstream tables and return its row count."""
    return lake.replace(table, lake.compute(table))


def rebuild_concurrently(lake: Lake, independent_tables: Iterable[Table]) -> None:
    """Rebuild tables concurrently. They must not depend on each other."""
    run_concurrently(
        lake.spark, *[partial(rebuild, lake, table) for table in independent_tables]
    )


def write_star_sources(source: Lake, target: Lake) -> None:
    """Populate ``target`` with the seven silver tables that feed the star schema.

    A table is only rebuilt from bronze if it is missing from ``source`` or predates the latest batch.
    """

    def write_table(table: Table) -> None:
        if not source.is_current(table):
            target.replace(table, source.compute(table))
        elif not source.root.is_same(target.root):
            target.replace(table, source.read(table))

    run_concurrently(
        target.spark, *[partial(write_table, table) for table in STAR_SOURCES]
    )


def rebuild_star(lake: Lake, silver_lake: Lake | None = None) -> None:
    """Rebuild a lake's star schema from its own silver tables, or from ``silver_lake`` if given."""

    def write_table(table: Table) -> None:
        lake.replace(table, (silver_lake or lake).compute(table))

    for stage in tables.LOAD_ORDER:
        run_concurrently(lake.spark, *[partial(write_table, table) for table in stage])


def build_silver_as_of(source: Lake, batch_filter: Column) -> Lake:
    """Build the star schema's silver inputs in a new lake from batches matching ``batch_filter``."""
    lake = Lake(source.spark)
    writes = [
        partial(lake.replace, t, source.from_batches(t, batch_filter))
        for t in STAR_SOURCES
    ]
    run_concurrently(lake.spark, *writes)
    return lake


def load_star(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load silver and star tables; return each star table's row count, month count and control total."""
    lake = Lake(spark, out_dir)
    write_star_sources(Lake(spark, data_dir), lake)
    rebuild_star(lake)
    return union_by_name(
        _compute_control_totals(table, lake.read(table)) for table in tables.STAR_TABLES
    )


def _compute_control_totals(table: Table, df: DataFrame) -> DataFrame:
    month_count = (
        F.count_distinct(month_key(table.month_of)) if table.month_of else F.lit(None)
    )
    total = F.sum(CONTROL_TOTALS[table]) if table in CONTROL_TOTALS else F.lit(None)
    return df.agg(
        F.lit(table.name).alias("table_name"),
        F.count("*").alias("row_count"),
        month_count.cast("bigint").alias("months"),
        total.cast("double").alias("total"),
    )


def reload_months(lake: Lake, fact: Table, df: DataFrame, first_month: int) -> None:
    """Overwrite a fact table's partitions from ``first_month`` (yyyyMM) onwards with rows from ``df``.

    Partitions for earlier months and undated rows are left unchanged. A partition in the reload
    range is dropped if ``df`` has no rows for it.
    """
    month = month_key(fact.month_of)
    partition_values = lake.location(fact).partition_values(fact.partition_by[0])
    existing_months = {
        int(value)
        for value in partition_values
        if value.isdigit() and int(value) >= first_month
    }
    with cached(df.where(month >= first_month)) as recent_rows:
        incoming_months = {
            row[0] for row in recent_rows.select(month).distinct().collect()
        }
        partitions_to_drop = [
            [value] for value in sorted(existing_months - incoming_months)
        ]
        lake.replace_partitions(
            fact, recent_rows, f"reload from {first_month}", partitions_to_drop
        )


def build_recent_item_facts(source: Lake, first_month: int) -> DataFrame:
    """Build item fact rows from ``first_month`` onwards.

    Older items are filtered out before parsing and deduplication.
    """
    orders = source.get(tables.ORDERS_ENRICHED).where(
        month_key(PURCHASED_AT) >= first_month
    )
    orders = write_through(orders)
    items_table = ITEMS.silver if source.is_current(ITEMS.silver) else ITEMS.bronze
    recent_items = semi_join(source.read(items_table), orders.select("order_id"))
    return derive(
        tables.FACT_ORDER_ITEMS,
        {items_table: recent_items, tables.ORDERS_ENRICHED: orders},
    )


def fact_month_reload(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    first_load_before: str = "2024-01-01",
    first_month: int = 202311,
) -> DataFrame:
    """Reload recent partitions of the item fact table and return metrics for every stored month.

    If the table does not exist, it is first built from the batches before ``first_load_before``.
    """
    source = Lake(spark, data_dir)
    lake = Lake(spark, out_dir)
    fact = tables.FACT_ORDER_ITEMS
    if not lake.has(fact):
        lake.replace(fact, source.from_batches(fact, loaded_before(first_load_before)))
    reload_months(lake, fact, build_recent_item_facts(source, first_month), first_month)
    return summarise(
        lake.read(fact),
        [month_key(fact.month_of).alias("purchase_month")],
        row_count="count(*)",
        orders="count(DISTINCT order_id)",
        delivered_items=f"count_if({IS_DELIVERED})",
        total_price="sum(price)",
    )


def dim_customer(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the customer dimension, with one row per unique customer."""
    return publish(tables.DIM_CUSTOMER, spark, data_dir, out_dir)


def dim_product(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the product dimension, with each product's current category."""
    return publish(tables.DIM_PRODUCT, spark, data_dir, out_dir)


def dim_seller(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the seller dimension, with each seller's current city and state."""
    return publish(tables.DIM_SELLER, spark, data_dir, out_dir)


def dim_location(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the location dimension, with each distinct city and state of a customer or seller."""
    return publish(tables.DIM_LOCATION, spark, data_dir, out_dir)


def dim_delivery(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the delivery dimension, with each delivered order's lifecycle timestamps and duration."""
    return publish(tables.DIM_DELIVERY, spark, data_dir, out_dir)


def dim_reviews(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the review dimension, with each reviewed order's mean score."""
    return publish(tables.DIM_REVIEWS, spark, data_dir, out_dir)


def fact_orders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the order fact table, with customer, location, total payment and mean review score."""
    return publish(tables.FACT_ORDERS, spark, data_dir, out_dir)


def fact_order_items(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the item fact table, with the order's purchase time, status, customer and location."""
    return publish(tables.FACT_ORDER_ITEMS, spark, data_dir, out_dir)


def orders_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders of known customers with lifecycle timestamps, unique customer ID and address."""
    return Lake(spark, data_dir).get(tables.ORDERS_ENRICHED)


def payments_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sum of current payments per order ID, including IDs with no matching order."""
    return Lake(spark, data_dir).get(tables.PAYMENTS_PER_ORDER)
