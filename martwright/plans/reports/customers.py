"""Customer lifetime value, RFM scoring and identity resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.dates import months_crossed
from martwright.functions.money import clamp_to_long, cents
from martwright.operators.aggregates import summarise
from martwright.operators.components import component_roots
from martwright.operators.joins import lookup_join
from martwright.operators.ranks import with_quantile_scores
from martwright.plans.marketplace import (
    CUSTOMERS,
    IS_DELIVERED,
    CUSTOMER_UNIQUE_ID,
    PURCHASED_AT,
)
from martwright.plans.marts.tables import compute_cohort_activity
from martwright.plans.star.tables import FACT_ORDERS
from martwright.session import checkpoint
from martwright.sources.lake import Lake


def compute_lifetime_value(orders: DataFrame) -> DataFrame:
    """Compute each cohort's monthly, cumulative and per-customer revenue from delivered orders.

    Every month up to the latest purchase month has a row, including months without orders.
    """
    activity = compute_cohort_activity(
        orders, paid=f"sum(payment_value) FILTER (WHERE {IS_DELIVERED})"
    )
    cohort_keys = ["month", "months_passed"]
    cohort_totals = checkpoint(
        summarise(activity, cohort_keys, active="count(*)", revenue="sum(paid)")
    )
    latest_month = cohort_totals.selectExpr(
        "max(add_months(month, months_passed))"
    ).scalar()
    month_spine = (
        cohort_totals.where("months_passed = 0")
        .withColumn("latest", latest_month)
        .select(
            "month",
            F.explode(F.sequence(F.lit(0), months_crossed("month", "latest"))).alias(
                cohort_keys[1]
            ),
            F.col("active").alias("cohort_size"),
        )
    )
    running_total_sql = "sum(revenue) OVER (PARTITION BY month ORDER BY months_passed)"
    return (
        month_spine.join(cohort_totals.drop("active"), cohort_keys, "left")
        .fillna({"revenue": 0})
        .selectExpr("*", f"{running_total_sql} AS cumulative_revenue")
        .selectExpr("*", "cumulative_revenue / cohort_size AS value_per_customer")
    )


def cohort_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report customer lifetime value as each cohort's cumulative payments per customer."""
    return compute_lifetime_value(Lake(spark, data_dir).get(FACT_ORDERS))


def compute_rfm_metrics(orders: DataFrame) -> DataFrame:
    """Compute recency, order count and spend in cents per unique customer.

    Recency is the number of days from the customer's last purchase to the latest purchase overall.
    """
    purchases = orders.dropna(subset=[CUSTOMER_UNIQUE_ID, PURCHASED_AT]).withColumn(
        "cents", cents("payment_value")
    )
    customer_totals = checkpoint(
        summarise(
            purchases,
            [CUSTOMER_UNIQUE_ID],
            last_purchase=f"max({PURCHASED_AT})",
            orders="count(*)",
            spent_cents=clamp_to_long("coalesce(sum(cents), 0)"),
        )
    )
    latest_purchase = customer_totals.selectExpr("max(last_purchase)").scalar()
    recency = F.datediff(latest_purchase, "last_purchase").alias("recency_days")
    return customer_totals.select(CUSTOMER_UNIQUE_ID, recency, "orders", "spent_cents")


def compute_rfm_scores(orders: DataFrame) -> DataFrame:
    """Assign each unique customer quintile scores (1 to 5) for recency, frequency and spend."""
    score_expressions = {
        "recency_score": "-recency_days",
        "frequency_score": "orders",
        "monetary_score": "spent_cents",
    }
    return with_quantile_scores(
        compute_rfm_metrics(orders), score_expressions, levels=5
    )


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every customer from 1 to 5 on recency, frequency and spend, for campaign targeting."""
    return compute_rfm_scores(Lake(spark, data_dir).get(FACT_ORDERS))


def resolve_identities(customers: DataFrame) -> DataFrame:
    """Group unique customer IDs that shared a ``customer_id`` in any batch, directly or transitively.

    Each group is identified by its smallest ID. Each ID gets an edge only to the smallest ID that
    shared its ``customer_id``, which yields the same connected components as linking all pairs.
    """
    id_pairs = checkpoint(
        customers.select("customer_id", CUSTOMER_UNIQUE_ID)
        .dropna(subset=[CUSTOMER_UNIQUE_ID])
        .distinct()
    )
    id_stats = summarise(
        id_pairs, ["customer_id"], smallest=f"min({CUSTOMER_UNIQUE_ID})", ids="count(*)"
    )
    edges = lookup_join(id_pairs, id_stats.where("ids > 1"), "customer_id", "inner")
    roots = component_roots(
        edges.selectExpr(f"{CUSTOMER_UNIQUE_ID} AS a", "smallest AS b")
    )
    group_assignments = lookup_join(
        id_pairs.select(CUSTOMER_UNIQUE_ID).distinct(),
        roots.toDF(CUSTOMER_UNIQUE_ID, "root"),
        CUSTOMER_UNIQUE_ID,
    ).selectExpr(
        CUSTOMER_UNIQUE_ID, f"coalesce(root, {CUSTOMER_UNIQUE_ID}) AS group_id"
    )
    group_sizes = summarise(
        roots, [F.col("root").alias("group_id")], group_size="count(*) + 1"
    )
    return lookup_join(group_assignments, group_sizes, "group_id").fillna(
        {"group_size": 1}
    )


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group unique customer IDs linked by corrections, so that each customer is counted once."""
    return resolve_identities(Lake(spark, data_dir).read(CUSTOMERS.bronze))
