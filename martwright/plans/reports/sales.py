"""Sales reports by period, state, category and payment type."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.dates import day_of, month_of
from martwright.operators.aggregates import summarise
from martwright.operators.joins import lookup_join
from martwright.plans.marketplace import (
    IS_DELIVERED,
    ORDERS,
    PAYMENTS,
    CUSTOMER_UNIQUE_ID,
    PURCHASED_AT,
)
from martwright.plans.star.tables import (
    DIM_PRODUCT,
    FACT_ORDER_ITEMS,
    FACT_ORDERS,
    PURCHASES,
    with_category,
)
from martwright.session import checkpoint
from martwright.sources.lake import Lake


def count_orders_by_month(orders: DataFrame) -> DataFrame:
    """Count orders of any status per purchase month, grouping undated orders under a null month."""
    return summarise(
        orders, [month_of(PURCHASED_AT).alias("month")], total_orders="count(*)"
    )


def report_orders_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the order count per purchase month for the dashboard."""
    return count_orders_by_month(Lake(spark, data_dir).get(PURCHASES))


def roll_up_sales(items: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate delivered sales by month, state and category, including all subtotals.

    ``totalled`` is a grouping ID bitmask (month = 4, state = 2, category = 1) that distinguishes
    subtotals from null values in the data. An order has one month and one state, but can span
    several categories. Rolling up category within each order first needs one distinct count
    instead of two, so rows are expanded 8 times instead of 24.
    """
    delivered_items = with_category(items.where(IS_DELIVERED), products).withColumns(
        {"month": month_of(PURCHASED_AT), "state": F.col("customer_state")}
    )
    order_keys = ["order_id", "month", "state", CUSTOMER_UNIQUE_ID]
    per_order = delivered_items.groupingSets(
        [[*order_keys, "category"], order_keys], *order_keys, "category"
    ).agg(
        F.grouping("category").alias("all_categories"),
        F.count("*").alias("items"),
        F.sum("price").alias("revenue"),
        F.sum("freight_value").alias("freight"),
    )
    base_keys = ["all_categories", "category"]
    grouping_sets = [
        [*base_keys, "month", "state"],
        [*base_keys, "month"],
        [*base_keys, "state"],
        base_keys,
    ]
    totals = per_order.groupingSets(grouping_sets, *base_keys, "month", "state").agg(
        (F.grouping("month") * 4 + F.grouping("state") * 2).alias(
            "all_months_or_states"
        ),
        F.sum("items").alias("items"),
        F.count("*").alias("orders"),
        F.count_distinct(CUSTOMER_UNIQUE_ID).alias("customers"),
        F.sum("revenue").alias("revenue"),
        F.sum("freight").alias("freight"),
    )
    return totals.selectExpr(
        "all_months_or_states + all_categories AS totalled",
        *[
            "month",
            "state",
            "category",
            "items",
            "orders",
            "customers",
            "revenue",
            "freight",
        ],
    )


def sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delivered sales for every combination of month, state and category, for drill-down."""
    lake = Lake(spark, data_dir)
    return roll_up_sales(lake.get(FACT_ORDER_ITEMS), lake.get(DIM_PRODUCT))


def compute_sales_trend(orders: DataFrame) -> DataFrame:
    """Compute orders, rolling 7-day sales and 28-day distinct customers per state and calendar day.

    The distinct count is an exact running sum, which avoids exploding orders into 28 windows. Each
    customer's purchase day emits +1, then -1 after 28 days or at their next purchase, whichever
    comes first.
    """
    daily_purchases = summarise(
        orders.dropna(subset=[PURCHASED_AT, "customer_state"]),
        [
            F.col("customer_state").alias("state"),
            CUSTOMER_UNIQUE_ID,
            day_of(PURCHASED_AT).alias("day"),
        ],
        orders="count(*)",
        payments=f"sum(payment_value) FILTER (WHERE {IS_DELIVERED})",
    )
    next_purchase_day = (
        f"lead(day) OVER (PARTITION BY state, {CUSTOMER_UNIQUE_ID} ORDER BY day)"
    )
    events = daily_purchases.selectExpr(
        "*",
        f"least(date_add(day, 28), {next_purchase_day}) AS lapses",
        f"if({CUSTOMER_UNIQUE_ID} IS NULL, 0, 1) AS buyer",
    ).selectExpr(
        "state",
        """stack(2, day, orders, payments, buyer, lapses, 0L, NULL, -buyer)
           AS (event_day, new_orders, new_payments, new_buyers)""",
    )
    daily_totals = checkpoint(
        summarise(
            events,
            ["state", F.col("event_day").alias("day")],
            orders="sum(new_orders)",
            payments="sum(new_payments)",
            buyers="sum(new_buyers)",
        )
    )
    days = (
        daily_totals.where("orders > 0")
        .selectExpr("sequence(min(day), max(day))")
        .scalar()
    )
    states = daily_totals.select("state").distinct().withColumn("days", days)
    date_spine = states.selectExpr("state", "explode(days) AS day")
    trailing_window = "OVER (PARTITION BY state ORDER BY day ROWS {} PRECEDING)"
    return (
        date_spine.join(daily_totals, ["state", "day"], "left")
        .fillna(0)
        .selectExpr(
            "state",
            "day",
            "orders",
            f"sum(orders) {trailing_window.format(6)} AS orders_7d",
            f"sum(payments) {trailing_window.format(6)} AS payments_7d",
            f"sum(buyers) {trailing_window.format('UNBOUNDED')} AS customers_28d",
        )
    )


def rolling_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rolling 7-day sales and 28-day distinct customers per state and day."""
    return compute_sales_trend(Lake(spark, data_dir).get(FACT_ORDERS))


def compute_payment_mix(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute value, monthly share and average instalments per purchase month and payment type."""
    order_months = orders.select(
        "order_id", month_of(PURCHASED_AT).alias("month")
    ).dropna()
    return summarise(
        lookup_join(payments, order_months, "order_id", "inner"),
        ["month", "payment_type"],
        payments="count(*)",
        orders="count(DISTINCT order_id)",
        total_value="sum(payment_value)",
        value_share="sum(payment_value) / sum(sum(payment_value)) OVER (PARTITION BY month)",
        avg_installments="avg(payment_installments)",
    )


def payment_mix_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the monthly payment mix: value, share and instalments per payment type."""
    lake = Lake(spark, data_dir)
    return compute_payment_mix(
        lake.get(PAYMENTS.silver), lake.get(ORDERS.up_to(PURCHASED_AT).silver)
    )
