"""The six data marts, built from the star schema. Each has exactly one row per key.

Sums and averages ignore nulls and are null when there are no non-null values, except where a
docstring specifies 0.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions.dates import day_of, month_of, months_crossed
from martwright.operators.aggregates import summarise, summarise_levels
from martwright.operators.joins import lookup_join, force_shuffle_join, union_by_name
from martwright.plans.marketplace import (
    IS_CANCELED,
    IS_DELIVERED,
    LATE,
    CUSTOMER_UNIQUE_ID,
    PURCHASED_AT,
)
from martwright.plans.star.tables import (
    DIM_DELIVERY,
    DIM_PRODUCT,
    DIM_SELLER,
    FACT_ORDERS,
    ITEM_LINES,
    ITEM_ORDER_IDS,
    ITEMS_WITH_CUSTOMER,
    ORDERS_WITH_REVIEW,
    ORDERS_WITH_CUSTOMER,
    PURCHASES,
)
from martwright.sources.lake import Table

# Additive measures over items joined to their order's outcome.
_SALES_AGGREGATIONS = {
    "items_ordered": "count(*)",
    "items_canceled": f"count_if({IS_CANCELED})",
    "revenue": f"sum(price) FILTER (WHERE {IS_DELIVERED})",
}
_PRODUCT_AGGREGATIONS = {
    "items_priced": "count(price)",
    "items_rated": "count(product_score)",
    "prices": "sum(price)",
    "ratings": "sum(product_score)",
}


def count_items_per_order(items: DataFrame, **measures: str) -> DataFrame:
    """Count ``items`` and compute any extra ``measures`` for each order that has items."""
    return summarise(items, ["order_id"], items="count(*)", **measures)


def with_item_count(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Add the ``items`` count to the order fact table; it is null for orders without items."""
    return orders.join(
        force_shuffle_join(count_items_per_order(items)), "order_id", "left"
    )


def aggregate_daily_sales(orders_with_item_count: DataFrame) -> DataFrame:
    """Build the daily sales mart from orders that already have an ``items`` count."""
    return summarise(
        orders_with_item_count,
        [day_of(PURCHASED_AT).alias("day")],
        total_orders="count(*)",
        orders_delivered=f"count_if({IS_DELIVERED})",
        total_payments=f"sum(payment_value) FILTER (WHERE {IS_DELIVERED})",
        avg_payments=f"avg(payment_value) FILTER (WHERE {IS_DELIVERED})",
        avg_review="avg(review_score)",
        items_per_order="avg(coalesce(items, 0))",
    )


def daily_sales(orders: DataFrame, items: DataFrame | None = None) -> DataFrame:
    """Aggregate orders, deliveries, delivered-order payments, review score and basket size by day.

    ``items`` is required only if ``orders`` does not have an item count yet.
    """
    return aggregate_daily_sales(
        orders if items is None else with_item_count(orders, items)
    )


def flag_single_owner_orders(items: DataFrame, **owner_columns: str) -> DataFrame:
    """Extend :func:`count_items_per_order` with flags for single-seller or single-product orders.

    ``owner_columns`` maps each flag name to the ID column to check. A review covers a whole order,
    so it can be attributed to a seller or product only if the order has a single item or exactly
    one distinct non-null ID in that column.
    """
    single_owner_sql = "count(*) = 1 OR coalesce(min({0}) = max({0}), false)"
    return count_items_per_order(
        items,
        **{
            flag: single_owner_sql.format(column)
            for flag, column in owner_columns.items()
        },
    )


def with_attributed_scores(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Add the ``items`` count, and the review score as ``seller_score`` and ``product_score``.

    Each score is null unless the review can be attributed to a single seller or product.
    """
    owner_flags = flag_single_owner_orders(
        items, one_seller="seller_id", one_product="product_id"
    )
    return orders.join(force_shuffle_join(owner_flags), "order_id", "left").selectExpr(
        *orders.columns,
        "items",
        "if(one_seller, review_score, NULL) AS seller_score",
        "if(one_product, review_score, NULL) AS product_score",
    )


def order_outcomes(orders: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Add ``delivery_days`` and ``is_late`` to the order fact; both are null if undelivered."""
    delivery_metrics = deliveries.selectExpr(
        "order_id", "delivery_days", f"{LATE} AS is_late"
    )
    return orders.join(force_shuffle_join(delivery_metrics), "order_id", "left")


def order_summaries(
    orders: DataFrame, deliveries: DataFrame, items: DataFrame
) -> DataFrame:
    """Enrich the order fact table with the delivery and item columns that the marts need."""
    return with_attributed_scores(order_outcomes(orders, deliveries), items)


def aggregate_seller_totals(
    enriched_items: DataFrame, per: Sequence[Column] = (), **measures: str
) -> DataFrame:
    """Compute additive counts and sums per seller from items joined to their order's outcome."""
    return summarise(
        enriched_items,
        [*per, "seller_id"],
        **_SALES_AGGREGATIONS,
        items_sold=f"count_if({IS_DELIVERED})",
        items_scored="count(review_score)",
        items_timed="count(delivery_days)",
        scores="sum(review_score)",
        days="sum(delivery_days)",
        **measures,
    )


def compute_seller_rates(sums: DataFrame) -> DataFrame:
    """Build the seller mart from :func:`aggregate_seller_totals` output with one row per seller."""
    return sums.selectExpr(
        "seller_id",
        "items_ordered",
        "items_sold",
        "coalesce(revenue, 0) AS total_revenue",
        "try_divide(revenue, items_sold) AS avg_revenue",
        "try_divide(scores, items_scored) AS avg_review_score",
        "100 * items_canceled / items_ordered AS cancellation_rate",
        "try_divide(days, items_timed) AS avg_delivery_days",
    )


def seller_metrics(sums: DataFrame) -> DataFrame:
    """Compute volume, revenue, cancellation rate, review score and delivery time per seller.

    Total revenue is 0 if nothing was delivered.
    """
    return compute_seller_rates(_sum_by_key(sums, "seller_id"))


def product_metrics(sums: DataFrame, products: DataFrame) -> DataFrame:
    """Compute units, cancellation rate, revenue, average price and review score per product.

    Total revenue is 0 if nothing was delivered.
    """
    metrics = _sum_by_key(sums, "product_id").selectExpr(
        "product_id",
        "items_ordered AS total_orders",
        "100 * items_canceled / items_ordered AS cancelation_rate",
        "coalesce(revenue, 0) AS total_revenue",
        "try_divide(prices, items_priced) AS avg_price",
        "try_divide(ratings, items_rated) AS avg_review_score",
    )
    # Both sides are unique on the join key and already partitioned by it, so no shuffle is needed.
    return metrics.join(force_shuffle_join(products), "product_id", "left").fillna(
        {"category": ""}
    )


def _join_order_outcomes(items: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Join items to order outcomes, setting ``review_score`` to the seller-attributed score."""
    line_items = items.select("order_id", "seller_id", "product_id", "price")
    enriched_items = lookup_join(
        line_items, force_shuffle_join(outcomes), "order_id", "inner"
    )
    return enriched_items.withColumn("review_score", F.col("seller_score"))


def _aggregate_by_seller_product(items: DataFrame, summaries: DataFrame) -> DataFrame:
    return aggregate_seller_totals(
        _join_order_outcomes(items, summaries),
        [F.col("product_id")],
        **_PRODUCT_AGGREGATIONS,
    )


def _aggregate_by_seller(
    items: DataFrame, orders: DataFrame, deliveries: DataFrame
) -> DataFrame:
    return aggregate_seller_totals(
        _join_order_outcomes(items, order_summaries(orders, deliveries, items))
    )


def _aggregate_by_product(items: DataFrame, orders: DataFrame) -> DataFrame:
    enriched_items = _join_order_outcomes(items, with_attributed_scores(orders, items))
    return summarise(
        enriched_items, ["product_id"], **_SALES_AGGREGATIONS, **_PRODUCT_AGGREGATIONS
    )


def _sum_by_key(sums: DataFrame, key: str) -> DataFrame:
    return summarise(
        sums, [key], **{name: f"sum({name})" for name in sums.columns if name != key}
    )


def customer_metrics(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Compute orders, spend, lifetime and review score per unique customer.

    Item metrics are 0 for customers without items. Each customer's items are pre-aggregated by
    order, by seller and by (order, seller). These rows are then counted in the same aggregation as
    the order fact table, which avoids a join on customer.
    """
    item_counts = summarise_levels(
        items,
        [CUSTOMER_UNIQUE_ID],
        {
            "order": ["order_id"],
            "seller": ["seller_id"],
            "pair": ["order_id", "seller_id"],
        },
        items="count(*)",
    )
    total_items = "sum(if(level = 'order', items, 0))"
    orders_with_items = "greatest(count_if(level = 'order'), 1)"
    return summarise(
        union_by_name([orders, item_counts]),
        [CUSTOMER_UNIQUE_ID],
        total_orders="count_if(level IS NULL)",
        total_spent="sum(payment_value)",
        avg_order_value="avg(payment_value)",
        first_purchase_date=f"min({PURCHASED_AT})",
        last_purchase_date=f"max({PURCHASED_AT})",
        lifetime_days=f"datediff(max({PURCHASED_AT}), min({PURCHASED_AT}))",
        avg_review_score="avg(review_score)",
        total_items=total_items,
        items_per_order=f"{total_items} / {orders_with_items}",
        total_sellers="count(seller_id) FILTER (WHERE level = 'seller')",
        sellers_per_order=f"count(seller_id) FILTER (WHERE level = 'pair') / {orders_with_items}",
    )


def city_metrics(outcomes: DataFrame, sellers: DataFrame) -> DataFrame:
    """Compute order, payment, customer, review, delivery and seller metrics per city and state.

    The late delivery rate is relative to all orders, delivered or not. The median is exact: it is
    computed from a per-city histogram of delivery days, which stays small regardless of city size.
    """
    location_keys = ["city", "state"]
    orders_with_location = outcomes.withColumnsRenamed(
        {"customer_city": "city", "customer_state": "state"}
    )
    partial_aggregates = summarise_levels(
        orders_with_location,
        location_keys,
        {"duration": ["delivery_days"], "buyer": [CUSTOMER_UNIQUE_ID]},
        orders="count(*)",
        late="count_if(is_late)",
        payments=f"sum(payment_value) FILTER (WHERE {IS_DELIVERED})",
        paid=f"count(payment_value) FILTER (WHERE {IS_DELIVERED})",
        scores="sum(review_score)",
        scored="count(review_score)",
    )

    def build_sum_sql(measure: str) -> str:
        return f"sum({measure}) FILTER (WHERE level = 'duration')"

    metrics = summarise(
        partial_aggregates,
        location_keys,
        total_orders=build_sum_sql("orders"),
        total_payments=build_sum_sql("payments"),
        avg_payments=f"try_divide({build_sum_sql('payments')}, {build_sum_sql('paid')})",
        total_customers=f"count({CUSTOMER_UNIQUE_ID})",
        avg_review_score=f"try_divide({build_sum_sql('scores')}, {build_sum_sql('scored')})",
        avg_delivery_days=(
            "sum(orders * delivery_days) / sum(orders) FILTER (WHERE delivery_days IS NOT NULL)"
        ),
        median_delivery_days="percentile(delivery_days, 0.5, orders)",
        late_delivery_rate=f"100 * {build_sum_sql('late')} / {build_sum_sql('orders')}",
    )
    seller_counts = summarise(
        sellers.withColumnsRenamed({"seller_city": "city", "seller_state": "state"}),
        location_keys,
        sellers_in_city="count(seller_id)",
    )
    return metrics.join(seller_counts, location_keys, "left").fillna(
        {"sellers_in_city": 0}
    )


def compute_cohort_activity(orders: DataFrame, **measures: str) -> DataFrame:
    """Count orders and compute any extra ``measures`` per unique customer and active month.

    ``month`` is the customer's cohort (first purchase month) and ``months_passed`` is the offset
    from it. Orders are pre-aggregated by month, so window partitions stay small under heavy skew,
    such as one customer placing a third of all orders.
    """
    monthly_activity = summarise(
        orders.dropna(subset=[CUSTOMER_UNIQUE_ID, PURCHASED_AT]),
        [CUSTOMER_UNIQUE_ID, month_of(PURCHASED_AT).alias("active_month")],
        orders="count(*)",
        **measures,
    )
    cohort_month = F.min("active_month").over(Window.partitionBy(CUSTOMER_UNIQUE_ID))
    return monthly_activity.withColumn("month", cohort_month).withColumn(
        "months_passed", months_crossed("month", "active_month")
    )


def count_cohort_active_users(orders: DataFrame) -> DataFrame:
    """Count ``active_users`` per cohort and month offset."""
    return summarise(
        compute_cohort_activity(orders),
        ["month", "months_passed"],
        active_users="count(*)",
    )


def with_retention(cohort_counts: DataFrame) -> DataFrame:
    """Add ``cohort_size`` (active users in the cohort's first month) and ``retention_rate``."""
    cohort_size_sql = (
        "max(if(months_passed = 0, active_users, NULL)) OVER (PARTITION BY month)"
    )
    return cohort_counts.selectExpr(
        "*", f"{cohort_size_sql} AS cohort_size"
    ).selectExpr("*", "100 * active_users / cohort_size AS retention_rate")


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute the percentage of each month's first-time customers who order in each later month."""
    return with_retention(count_cohort_active_users(orders))


ORDER_SUMMARIES = Table(
    "order_summaries",
    f"""{FACT_ORDERS.schema}, delivery_days int, is_late boolean, items bigint,
        seller_score double, product_score double""",
    order_summaries,
    [FACT_ORDERS, DIM_DELIVERY, ITEM_LINES],
)

# Narrower variants of ORDER_SUMMARIES for consumers that need only item counts or delivery columns.
ORDERS_WITH_ITEM_COUNT = replace(
    ORDER_SUMMARIES,
    schema=f"{FACT_ORDERS.schema}, items bigint",
    build=with_item_count,
    inputs=[FACT_ORDERS, ITEM_ORDER_IDS],
)
ORDERS_WITH_DELIVERY = replace(
    ORDER_SUMMARIES,
    schema=f"{FACT_ORDERS.schema}, delivery_days int, is_late boolean",
    build=order_outcomes,
    inputs=[FACT_ORDERS, DIM_DELIVERY],
)

_SALES_SCHEMA = "items_ordered bigint, items_canceled bigint, revenue double"
_SELLER_SCHEMA = """seller_id string, items_sold bigint, items_scored bigint, items_timed bigint,
    scores double, days bigint"""
_PRODUCT_SCHEMA = """product_id string, items_priced bigint, items_rated bigint, prices double,
    ratings double"""

# One row per offer, i.e. per (seller, product) pair.
SELLER_PRODUCT_TOTALS = Table(
    "offer_sums",
    f"{_SELLER_SCHEMA}, {_PRODUCT_SCHEMA}, {_SALES_SCHEMA}",
    _aggregate_by_seller_product,
    [ITEM_LINES, ORDER_SUMMARIES],
)

# Variants of SELLER_PRODUCT_TOTALS for consumers that roll up by seller or by product anyway.
TOTALS_BY_SELLER = replace(
    SELLER_PRODUCT_TOTALS,
    schema=f"{_SELLER_SCHEMA}, {_SALES_SCHEMA}",
    build=_aggregate_by_seller,
    inputs=[ITEM_LINES, ORDERS_WITH_REVIEW, DIM_DELIVERY],
)
TOTALS_BY_PRODUCT = replace(
    SELLER_PRODUCT_TOTALS,
    schema=f"{_PRODUCT_SCHEMA}, {_SALES_SCHEMA}",
    build=_aggregate_by_product,
    inputs=[ITEM_LINES, ORDERS_WITH_REVIEW],
)

# Intermediate tables shared by several marts, in dependency order.
SHARED_INTERMEDIATE_TABLES = (ORDER_SUMMARIES, SELLER_PRODUCT_TOTALS)

MART_SALES_DAILY = Table(
    "mart_sales_daily",
    """day date, total_orders bigint, orders_delivered bigint, total_payments double,
       avg_payments double, avg_review double, items_per_order double""",
    daily_sales,
    [ORDERS_WITH_ITEM_COUNT],
    sort_by=["day"],
)

MART_SELLER = Table(
    "mart_seller",
    """seller_id string, items_ordered bigint, items_sold bigint, total_revenue double,
       avg_revenue double, avg_review_score double, cancellation_rate double,
       avg_delivery_days double""",
    seller_metrics,
    [TOTALS_BY_SELLER],
    sort_by=["seller_id"],
)

MART_CUSTOMER = Table(
    "mart_customer",
    """customer_unique_id string, total_orders bigint, total_spent double, avg_order_value double,
       first_purchase_date timestamp_ntz, last_purchase_date timestamp_ntz, lifetime_days int,
       avg_review_score double, total_items bigint, items_per_order double, total_sellers bigint,
       sellers_per_order double""",
    customer_metrics,
    [ORDERS_WITH_CUSTOMER, ITEMS_WITH_CUSTOMER],
    sort_by=[CUSTOMER_UNIQUE_ID],
)

# Dashboards depend on the "cancelation" spelling in this mart's rate column.
MART_PRODUCT = Table(
    "mart_product",
    """product_id string, total_orders bigint, cancelation_rate double, total_revenue double,
       avg_price double, avg_review_score double, category string""",
    product_metrics,
    [TOTALS_BY_PRODUCT, DIM_PRODUCT],
    sort_by=["product_id"],
)

MART_CITY = Table(
    "mart_city",
    """city string, state string, total_orders bigint, total_payments double, avg_payments double,
       total_customers bigint, avg_review_score double, avg_delivery_days double,
       median_delivery_days double, late_delivery_rate double, sellers_in_city bigint""",
    city_metrics,
    [ORDERS_WITH_DELIVERY, DIM_SELLER],
    sort_by=["city", "state"],
)

MART_COHORT = Table(
    "mart_cohort",
    """month date, months_passed int, active_users bigint, cohort_size bigint,
       retention_rate double""",
    cohort_retention,
    [PURCHASES],
    sort_by=["month", "months_passed"],
)

MARTS = (
    MART_SALES_DAILY,
    MART_SELLER,
    MART_CUSTOMER,
    MART_PRODUCT,
    MART_CITY,
    MART_COHORT,
)
