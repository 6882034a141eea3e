"""Product reports: top sellers, cancellation rates and co-purchase analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martwright.functions.dates import month_of
from martwright.functions.money import clamp_to_long, cents
from martwright.operators.aggregates import summarise
from martwright.operators.baskets import centrality, build_memberships, frequent_pairs
from martwright.operators.joins import lookup_join
from martwright.operators.ranks import get_top_n_per_key
from martwright.plans.marketplace import IS_CANCELED, IS_DELIVERED, ITEMS, PURCHASED_AT
from martwright.plans.star.tables import DIM_PRODUCT, FACT_ORDER_ITEMS, with_category
from martwright.session import checkpoint
from martwright.sources.lake import Lake


def compute_category_cancellation_rates(
    items: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute the item count and the percentage of items in cancelled orders per category."""
    per_product = summarise(
        items, ["product_id"], units="count(*)", lost=f"count_if({IS_CANCELED})"
    )
    return summarise(
        with_category(per_product, products),
        ["category"],
        items="sum(units)",
        cancellation_rate="100 * sum(lost) / sum(units)",
    )


def report_cancel_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the item cancellation rate per category for the dashboard."""
    lake = Lake(spark, data_dir)
    return compute_category_cancellation_rates(
        lake.get(FACT_ORDER_ITEMS), lake.get(DIM_PRODUCT)
    )


def get_top_products(
    items: DataFrame, products: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` products by delivered revenue per month and category, with revenue share."""
    delivered_items = (
        items.where(IS_DELIVERED)
        .dropna(subset=[PURCHASED_AT])
        .withColumn("cents", cents("price"))
    )
    per_product = summarise(
        delivered_items,
        [month_of(PURCHASED_AT).alias("month"), "product_id"],
        items="count(*)",
        revenue="sum(cents)",
    )
    sales = checkpoint(with_category(per_product, products))
    group_keys = ["month", "category"]
    top_products = get_top_n_per_key(
        sales, group_keys, "revenue DESC, product_id", top_n
    )
    return top_products.join(
        summarise(sales, group_keys, total="sum(revenue)"), group_keys
    ).selectExpr(
        *group_keys,
        "rank AS product_rank",
        "product_id",
        "items",
        f"{clamp_to_long('revenue')} AS revenue_cents",
        "try_divide(double(revenue), double(total)) AS revenue_share",
    )


def top_products_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top ten products by revenue for each category and month."""
    lake = Lake(spark, data_dir)
    return get_top_products(lake.get(FACT_ORDER_ITEMS), lake.get(DIM_PRODUCT))


def find_copurchased_pairs(items: DataFrame) -> DataFrame:
    """Find product pairs that co-occur in at least two orders, with confidence and lift."""
    baskets = build_memberships(items, "order_id", "product_id")
    total_orders = baskets.select("basket").distinct().count()
    order_counts = summarise(baskets, ["item"], orders="count(*)")
    pairs = frequent_pairs(baskets).toDF("product_a", "product_b", "orders_both")
    for side in "ab":
        join_key = f"product_{side}"
        pairs = lookup_join(
            pairs, order_counts.toDF(join_key, f"orders_{side}"), join_key
        )
    return pairs.selectExpr(
        "*",
        "orders_both / orders_a AS confidence",
        f"orders_both / orders_a * {total_orders} / orders_b AS lift",
    )


def product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report co-purchased product pairs with confidence and lift, for cross-selling."""
    return find_copurchased_pairs(Lake(spark, data_dir).get(ITEMS.silver))


def compute_product_pagerank(
    items: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the degree and PageRank of each product that was co-purchased at least once."""
    ranked = centrality(
        build_memberships(items, "order_id", "product_id"), iterations, damping
    )
    return ranked.withColumnRenamed("item", "product_id")


def product_copurchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by their centrality in the co-purchase graph."""
    return compute_product_pagerank(Lake(spark, data_dir).get(ITEMS.silver))
