"""Jobs that write a single mart or refresh all six.

Each job reads ``data_dir``, writes to ``out_dir`` (a new shared directory by default) and reports
the stored result. Marts are always fully overwritten, so no stale rows survive a refresh.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martwright.operators.aggregates import summarise
from martwright.operators.joins import union_by_name
from martwright.plans.dataset import loaded_before
from martwright.plans.marts import tables
from martwright.plans.star.jobs import (
    rebuild_concurrently,
    build_silver_as_of,
    write_star_sources,
    rebuild_star,
)
from martwright.plans.star.tables import DIM_REVIEWS, FACT_ORDER_ITEMS, STAR_TABLES
from martwright.sources.lake import Lake, publish

# The column whose sum serves as a mart's control total.
CONTROL_TOTALS = {
    tables.MART_SALES_DAILY: "total_orders",
    tables.MART_SELLER: "items_ordered",
    tables.MART_CUSTOMER: "total_orders",
    tables.MART_PRODUCT: "total_orders",
    tables.MART_CITY: "total_orders",
    tables.MART_COHORT: "active_users",
}


def rebuild_marts(lake: Lake) -> None:
    """Rebuild all marts from the star schema, then register SQL views for both layers."""
    with lake.sharing(*tables.SHARED_INTERMEDIATE_TABLES):
        rebuild_concurrently(lake, tables.MARTS)
    lake.register_views([*STAR_TABLES, *tables.MARTS])


def refresh_marts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    first_load_before: str | None = "2023-12-01",
) -> DataFrame:
    """Refresh the star schema and marts; return each mart's row count and control total.

    If no marts exist yet, first run an initial load from the batches before ``first_load_before``;
    pass ``None`` to start with all batches.
    """
    source = Lake(spark, data_dir)
    target = Lake(spark, out_dir)
    if first_load_before and not any(map(target.has, tables.MARTS)):
        rebuild_star(
            target, build_silver_as_of(source, loaded_before(first_load_before))
        )
        rebuild_marts(target)
    write_star_sources(source, target)
    rebuild_star(target)
    rebuild_marts(target)
    return union_by_name(
        summarise(
            target.read(mart),
            mart=f"'{mart.name}'",
            row_count="count(*)",
            total=f"coalesce(sum({column}), 0)",
        )
        for mart, column in CONTROL_TOTALS.items()
    )


def mart_sales_daily(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish orders, deliveries, payments, review score and basket size per purchase date."""
    return publish(tables.MART_SALES_DAILY, spark, data_dir, out_dir)


def mart_seller(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish volume, revenue, cancellations, review score and delivery time per seller."""
    return publish(tables.MART_SELLER, spark, data_dir, out_dir)


def mart_customer(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish orders, spend, lifetime, reviews, items and sellers per unique customer."""
    return publish(tables.MART_CUSTOMER, spark, data_dir, out_dir)


def mart_product(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish units, cancellations, revenue, price, review score and category per product."""
    return publish(tables.MART_PRODUCT, spark, data_dir, out_dir)


def mart_city(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish order, payment, customer, review, delivery and seller metrics per city and state."""
    return publish(tables.MART_CITY, spark, data_dir, out_dir)


def mart_cohort(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish monthly customer retention for each first-purchase month cohort."""
    return publish(tables.MART_COHORT, spark, data_dir, out_dir)


def _get_attributable_reviews(lake: Lake, owner_column: str) -> DataFrame:
    multi_owner_orders = tables.flag_single_owner_orders(
        lake.get(FACT_ORDER_ITEMS), sole=owner_column
    ).where("NOT sole")
    return lake.get(DIM_REVIEWS).join(multi_owner_orders, "order_id", "left_anti")


def single_seller_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return review scores for seller attribution, excluding multi-seller orders."""
    return _get_attributable_reviews(Lake(spark, data_dir), "seller_id")


def single_product_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return review scores for product attribution, excluding multi-product orders."""
    return _get_attributable_reviews(Lake(spark, data_dir), "product_id")
