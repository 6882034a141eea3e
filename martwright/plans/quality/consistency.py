"""Cross-row consistency checks on silver rows that passed row-level validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.money import clamp_to_long, cents
from martwright.operators.aggregates import summarise
from martwright.operators.joins import lookup_join, union_by_name
from martwright.operators.ranks import compute_medians
from martwright.plans.dataset import Dataset
from martwright.plans.marketplace import (
    CUSTOMERS,
    GEOLOCATION,
    ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    REVIEWS,
    SELLERS,
)
from martwright.sources.lake import Lake

# (child dataset, foreign key column, parent dataset). Each references the parent's first key column.
FOREIGN_KEYS = (
    (ORDERS, "customer_id", CUSTOMERS),
    (ITEMS, "order_id", ORDERS),
    (PAYMENTS, "order_id", ORDERS),
    (REVIEWS, "order_id", ORDERS),
    (ITEMS, "product_id", PRODUCTS),
    (ITEMS, "seller_id", SELLERS),
    (CUSTOMERS, "customer_zip_code_prefix", GEOLOCATION),
    (SELLERS, "seller_zip_code_prefix", GEOLOCATION),
)


def find_orphan_keys(
    child: DataFrame, foreign_key: str, parent: DataFrame, parent_key: str
) -> DataFrame:
    """Return each non-null foreign key value missing from the parent, with its child row count."""
    key_counts = summarise(
        child.dropna(subset=[foreign_key]),
        [F.col(foreign_key).alias("missing_value")],
        child_rows="count(*)",
    )
    return key_counts.join(
        parent.selectExpr(f"{parent_key} AS missing_value"),
        "missing_value",
        "left_anti",
    )


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orphan foreign keys in silver; the star schema drops or null-fills those rows."""
    lake = Lake(spark, data_dir)
    lake.pin(ORDERS.up_to("customer_id").silver, ITEMS.up_to("seller_id").silver)

    def check_foreign_key(
        child: Dataset, foreign_key: str, parent: Dataset
    ) -> DataFrame:
        parent_key = parent.key[0]
        label = f"{child.silver_name.removeprefix('silver_')}.{foreign_key}"
        child_df = lake.get(child.up_to(foreign_key).silver)
        parent_df = lake.get(parent.up_to(parent_key).silver)
        return find_orphan_keys(
            child_df, foreign_key, parent_df, parent_key
        ).selectExpr(f"'{label}' AS link", "*")

    return union_by_name(
        check_foreign_key(*relationship) for relationship in FOREIGN_KEYS
    )


def reconcile_payments(
    orders: DataFrame, items: DataFrame, payments: DataFrame
) -> DataFrame:
    """Reconcile each order's item prices plus freight against its payments, in whole cents."""
    item_cost_cents = cents("price") + cents("freight_value")
    due = items.groupBy("order_id").agg(F.sum(item_cost_cents).alias("due"))
    paid = payments.groupBy("order_id").agg(F.sum(cents("payment_value")).alias("paid"))
    amounts = (
        orders.select("order_id")
        .join(due, "order_id", "left")
        .join(paid, "order_id", "left")
    )
    return amounts.selectExpr(
        "order_id",
        f"{clamp_to_long('due')} AS due_cents",
        f"{clamp_to_long('paid')} AS paid_cents",
        f"{clamp_to_long('paid - due')} AS difference_cents",
        """CASE WHEN due IS NULL THEN 'no_items'
                WHEN paid IS NULL THEN 'no_payment'
                WHEN paid > due THEN 'overpaid'
                WHEN paid < due THEN 'underpaid'
                ELSE 'settled' END AS outcome""",
    )


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each order as settled, overpaid, underpaid, missing items or missing payment."""
    lake = Lake(spark, data_dir)
    datasets = (ORDERS.up_to("order_id"), ITEMS, PAYMENTS)
    return reconcile_payments(*(lake.get(dataset.silver) for dataset in datasets))


def find_price_outliers(
    items: DataFrame, factor: float = 4, min_items: int = 5
) -> DataFrame:
    """Return items priced more than ``factor`` times above or below their product's exact median.

    Products with fewer than ``min_items`` rows have no reliable baseline and are skipped.
    """
    median_prices = compute_medians(items, ["product_id"], "price").where(
        F.col("total") >= min_items
    )
    return (
        lookup_join(items, median_prices, "product_id", "inner")
        .where(f"price > median * {factor} OR price < median / {factor}")
        .selectExpr(
            *ITEMS.key,
            "product_id",
            "price",
            "median AS median_price",
            "total AS product_items",
            "if(price > median, 'high', 'low') AS direction",
        )
    )


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report prices that pass validation but are far from their product's median price."""
    return find_price_outliers(Lake(spark, data_dir).get(ITEMS.silver))
