"""Reports on delivery times, stage durations and the impact of late deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.dates import day_of, month_of, seconds_between
from martwright.operators.aggregates import summarise
from martwright.operators.joins import lookup_join
from martwright.operators.ranks import rank_distinct_values, value_at_position_sql
from martwright.plans.marketplace import (
    APPROVED_AT,
    IS_CANCELED_OR_UNAVAILABLE,
    DISPATCHED_AT,
    ITEMS,
    ORDERS,
    IS_POOR_REVIEW,
    ESTIMATED_DELIVERY_AT,
    PURCHASED_AT,
    DELIVERED_AT,
)
from martwright.plans.star.tables import (
    DIM_DELIVERY,
    DIM_REVIEWS,
    ORDERS_ENRICHED,
    delivered_orders,
)
from martwright.session import checkpoint
from martwright.sources.lake import Lake

# Start and end timestamp columns for each delivery stage.
DELIVERY_STAGES = {
    "approval": (PURCHASED_AT, APPROVED_AT),
    "dispatch": (APPROVED_AT, DISPATCHED_AT),
    "transit": (DISPATCHED_AT, DELIVERED_AT),
}


def get_deliveries_with_location(lake: Lake) -> DataFrame:
    """Return deliveries for orders in the fact table, with the customer's ``city`` and ``state``."""
    column_renames = {"customer_city": "city", "customer_state": "state"}
    return delivered_orders(lake.get(ORDERS_ENRICHED)).withColumnsRenamed(
        column_renames
    )


def aggregate_deliveries_by_state(deliveries: DataFrame) -> DataFrame:
    """Compute the delivered order count and average delivery days per state."""
    return summarise(
        deliveries,
        ["state"],
        delivered_orders="count(*)",
        avg_delivery_days="avg(delivery_days)",
    )


def report_delivery_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the average delivery time per state for the dashboard."""
    return aggregate_deliveries_by_state(
        get_deliveries_with_location(Lake(spark, data_dir))
    )


def compute_stage_durations(deliveries: DataFrame) -> DataFrame:
    """Compute the mean, exact median and exact p90 duration of each stage, per state and month.

    A stage is included only if both timestamps are non-null and in chronological order.
    """
    duration_columns = [
        seconds_between(F.col(start), F.col(end)).alias(stage)
        for stage, (start, end) in DELIVERY_STAGES.items()
    ]
    stage_durations = (
        deliveries.dropna(subset=[PURCHASED_AT])
        .select("state", month_of(PURCHASED_AT).alias("month"), *duration_columns)
        .unpivot(["state", "month"], list(DELIVERY_STAGES), "stage", "seconds")
        .where("seconds >= 0")
    )
    group_keys = ["state", "month", "stage"]
    return summarise(
        rank_distinct_values(stage_durations, group_keys, "seconds"),
        group_keys,
        orders="sum(copies)",
        avg_seconds="sum(CAST(seconds AS double) * copies) / sum(copies)",
        median_seconds=value_at_position_sql("seconds", "(total + 1) DIV 2"),
        p90_seconds=value_at_position_sql("seconds", "(9 * total + 9) DIV 10"),
    )


def delivery_stage_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approval, dispatch and transit durations per state and month."""
    return compute_stage_durations(get_deliveries_with_location(Lake(spark, data_dir)))


def aggregate_scores_by_delay(
    deliveries: DataFrame, reviews: DataFrame, max_days: int = 14
) -> DataFrame:
    """Aggregate review scores by calendar days past the estimate, clamped to +/- ``max_days``."""
    days_late = f"greatest(least(datediff({DELIVERED_AT}, {ESTIMATED_DELIVERY_AT}), {max_days}), -{max_days})"
    return summarise(
        deliveries.dropna(subset=[DELIVERED_AT, ESTIMATED_DELIVERY_AT]).join(
            reviews, "order_id", "left"
        ),
        [F.expr(days_late).alias("days_late")],
        orders="count(*)",
        reviewed_orders="count(review_score)",
        low_orders=f"count_if({IS_POOR_REVIEW})",
        avg_review_score="avg(review_score)",
    )


def review_by_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report review scores by the number of days past the estimated delivery date."""
    lake = Lake(spark, data_dir)
    return aggregate_scores_by_delay(lake.get(DIM_DELIVERY), lake.get(DIM_REVIEWS))


def compute_dispatch_compliance(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute the late dispatch rate and average delay per seller and shipping deadline month."""
    items_with_deadline = items.dropna(subset=["seller_id", "shipping_limit_date"])
    items_with_delay = lookup_join(
        items_with_deadline,
        orders.select("order_id", DISPATCHED_AT),
        "order_id",
        "inner",
    ).withColumn(
        "excess", seconds_between(F.col("shipping_limit_date"), F.col(DISPATCHED_AT))
    )
    return summarise(
        items_with_delay,
        ["seller_id", month_of("shipping_limit_date").alias("month")],
        items="count(*)",
        dispatched_items="count(excess)",
        late_items="count_if(excess > 0)",
        late_rate="try_divide(100 * count_if(excess > 0), count(excess))",
        avg_hours_late="avg(excess) FILTER (WHERE excess > 0) / 3600",
    )


def seller_dispatch_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each seller hands items to the carrier after the shipping deadline."""
    lake = Lake(spark, data_dir)
    return compute_dispatch_compliance(lake.get(ITEMS.silver), lake.get(ORDERS.silver))


def compute_daily_backlog(orders: DataFrame) -> DataFrame:
    """Count open orders, and those past their estimated delivery date, per state and day.

    To avoid exploding each order into one row per open day, an order emits +1 deltas when it is
    purchased and when it becomes overdue, and matching -1 deltas on delivery. Running totals of
    the deltas give the daily counts.
    """
    order_intervals = (
        orders.where(
            f"({IS_CANCELED_OR_UNAVAILABLE}) IS NOT TRUE AND is_delivery_date_missing IS NOT TRUE"
        )
        .dropna(subset=[PURCHASED_AT])
        .select(
            F.col("customer_state").alias("state"),
            day_of(PURCHASED_AT).alias("opens"),
            day_of(DELIVERED_AT).alias("closes"),
            F.date_add(day_of(ESTIMATED_DELIVERY_AT), 1).alias("expires"),
        )
        .selectExpr("*", "if(expires < opens, opens, expires) AS turns")
        .selectExpr(
            "*", "if(coalesce(turns < closes, turns IS NOT NULL), 1, 0) AS late"
        )
    )
    events = order_intervals.selectExpr(
        "state",
        "stack(3, opens, 1, 0, turns, 0, late, closes, -1, -late) AS (day, open, overdue)",
    )
    daily_deltas = checkpoint(
        summarise(
            events.dropna(subset=["day"]),
            ["state", "day"],
            opened="sum(open)",
            turned="sum(overdue)",
            has_purchase="bool_or(open = 1)",
        )
    )
    state_window = "OVER (PARTITION BY state ORDER BY day)"
    backlog_intervals = daily_deltas.withColumn(
        "last_day", daily_deltas.where("has_purchase").selectExpr("max(day)").scalar()
    ).selectExpr(
        "state",
        "day AS since",
        f"least(date_sub(lead(day) {state_window}, 1), last_day) AS until",
        f"sum(opened) {state_window} AS open_orders",
        f"sum(turned) {state_window} AS overdue_orders",
    )
    return backlog_intervals.where("open_orders > 0 AND since <= until").selectExpr(
        "state",
        "explode(sequence(since, until)) AS day",
        "open_orders",
        "overdue_orders",
    )


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report open and overdue order counts per state and day."""
    return compute_daily_backlog(Lake(spark, data_dir).get(ORDERS_ENRICHED))
