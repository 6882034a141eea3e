"""Derive change logs, seller address history and sales restatements from bronze batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.dates import months_crossed
from martwright.operators.aggregates import summarise
from martwright.operators.joins import lookup_join, union_by_name
from martwright.operators.versions import get_changed_versions
from martwright.plans.dataset import BATCH_COLUMNS, Dataset
from martwright.plans.marketplace import (
    CUSTOMERS,
    ITEMS,
    ORDERS,
    PAYMENTS,
    PURCHASED_AT,
    REVIEWS,
    SELLERS,
)
from martwright.plans.marts.tables import MART_SALES_DAILY
from martwright.plans.star.tables import FACT_ORDER_ITEMS
from martwright.sources.lake import Lake, Table, publish

# Source datasets of the fact tables, grouped by their join key to orders.
FACT_INPUTS = {
    "order_id": (
        ORDERS.up_to(PURCHASED_AT),
        ITEMS,
        PAYMENTS,
        REVIEWS.up_to("review_score"),
    ),
    "customer_id": (CUSTOMERS,),
}


def detect_changes(dataset: Dataset, bronze: DataFrame) -> DataFrame:
    """Return the latest valid version per key and batch, keeping only new or changed records."""
    versions = dataset.latest(dataset.valid_rows(bronze), per=BATCH_COLUMNS)
    tracked_columns = [
        name for name in dataset.columns[: dataset.width] if name not in dataset.key
    ]
    return get_changed_versions(versions, dataset.key, BATCH_COLUMNS, tracked_columns)


def build_order_change_log(bronze: DataFrame) -> DataFrame:
    """Convert order snapshots into insert and update events, ignoring unchanged records."""
    return detect_changes(ORDERS, bronze).selectExpr(
        "order_id",
        *BATCH_COLUMNS,
        "if(previous IS NULL, 'insert', 'update') AS change_type",
        "changed_columns",
        "previous.order_status AS old_status",
        "order_status AS new_status",
    )


def order_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order inserts and updates for consumers that need changes instead of snapshots."""
    return build_order_change_log(Lake(spark, data_dir).read(ORDERS.bronze))


def address_periods(bronze: DataFrame) -> DataFrame:
    """Build SCD Type 2 seller address history; reverting to an old address starts a new period."""
    window_sql = f"OVER (PARTITION BY seller_id ORDER BY {', '.join(BATCH_COLUMNS)})"
    periods = detect_changes(SELLERS, bronze.where("seller_id IS NOT NULL")).selectExpr(
        *SELLERS.columns,
        f"row_number() {window_sql} AS period_no",
        "ingestion_timestamp AS valid_from",
        f"lead(ingestion_timestamp) {window_sql} AS valid_to",
    )
    return periods.selectExpr("*", "valid_to IS NULL AS is_current")


SELLER_ADDRESS_HISTORY = Table(
    "seller_address_history",
    """seller_id string, period_no int, seller_zip_code_prefix string, seller_city string,
       seller_state string, valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean""",
    address_periods,
    [SELLERS.bronze],
)


def seller_address_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return each seller's address history with validity periods."""
    return publish(SELLER_ADDRESS_HISTORY, spark, data_dir, out_dir)


def with_seller_address_at_purchase(items: DataFrame, periods: DataFrame) -> DataFrame:
    """Add a ``period`` column with each item's seller address as of the purchase time.

    Purchases that predate the history or have no timestamp get the first known address. A seller
    has at most one period per batch, so periods are collected into a small array per seller to
    avoid join fan-out.
    """
    period_sql = "struct(period_no, valid_from, seller_zip_code_prefix, seller_city, seller_state)"
    histories = summarise(periods, ["seller_id"], periods=f"collect_list({period_sql})")
    candidates_sql = (
        f"filter(periods, p -> p.period_no = 1 OR p.valid_from <= {PURCHASED_AT})"
    )
    return lookup_join(items, histories, "seller_id").selectExpr(
        *items.columns, f"array_max({candidates_sql}) AS period"
    )


def seller_address_at_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's seller address at purchase time; the star schema has only the latest."""
    lake = Lake(spark, data_dir)
    enriched_items = with_seller_address_at_purchase(
        lake.get(FACT_ORDER_ITEMS), lake.get(SELLER_ADDRESS_HISTORY)
    )
    return enriched_items.select(*ITEMS.key, "seller_id", "period.*").drop("valid_from")


def get_fact_changes(lake: Lake) -> DataFrame:
    """Return changes to the fact inputs with their ingestion date and order purchase time.

    A customer change is counted for every order that currently references that customer.
    """

    def get_dataset_changes(dataset: Dataset, join_key: str) -> DataFrame:
        versions = detect_changes(dataset, lake.read(dataset.bronze))
        return versions.selectExpr(
            f"'{dataset.name}' AS dataset", join_key, "ingestion_date"
        )

    orders = lake.get(ORDERS.up_to(PURCHASED_AT).silver).dropna(subset=[PURCHASED_AT])
    return union_by_name(
        lookup_join(
            union_by_name(
                get_dataset_changes(dataset, join_key) for dataset in datasets
            ),
            orders,
            join_key,
            "inner",
        )
        for join_key, datasets in FACT_INPUTS.items()
    )


def reload_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many months after purchase changes arrive, to size the reload lookback window.

    ``covered_share`` is the fraction of a dataset's changes that arrived at most ``months_back``
    month boundaries after the purchase, which a reload with that lookback would capture.
    """
    lag_counts = summarise(
        get_fact_changes(Lake(spark, data_dir)),
        [
            "dataset",
            months_crossed(PURCHASED_AT, "ingestion_date").alias("months_back"),
        ],
        versions="count(*)",
    )
    return lag_counts.selectExpr(
        "*",
        """sum(versions) OVER (PARTITION BY dataset ORDER BY months_back)
           / sum(versions) OVER (PARTITION BY dataset) AS covered_share""",
    )


def compare_daily_sales(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Join two snapshots of the daily sales mart, filling missing order counts with zero."""

    def select_metrics(mart: DataFrame, suffix: str) -> DataFrame:
        return mart.selectExpr(
            "day",
            f"total_orders AS orders_{suffix}",
            f"orders_delivered AS delivered_{suffix}",
            f"total_payments AS payments_{suffix}",
        )

    count_columns = ["orders_then", "orders_now", "delivered_then", "delivered_now"]
    joined = (
        select_metrics(previous, "then")
        .join(select_metrics(current, "now"), "day", "full")
        .fillna(0, count_columns)
    )
    return joined.select("day", *count_columns, "payments_then", "payments_now")


def sales_daily_restatement(
    spark: SparkSession, data_dir: str, *, known_on: str = "2023-07-01"
) -> DataFrame:
    """Compare daily sales as of ``known_on`` with current values, for days before that date."""
    lake = Lake(spark, data_dir)
    as_of_date = F.lit(known_on).cast("date")
    previous = lake.from_batches(
        MART_SALES_DAILY, F.col("ingestion_date") <= as_of_date
    )
    current = lake.from_batches(MART_SALES_DAILY, F.lit(True))
    return compare_daily_sales(previous, current).where(F.col("day") < as_of_date)
