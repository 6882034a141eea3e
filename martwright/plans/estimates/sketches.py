"""Estimate quantiles, distinct buyers and hot keys using bounded-size sketches."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.dates import month_of
from martwright.operators.aggregates import summarise
from martwright.operators.joins import union_by_name
from martwright.plans.marketplace import (
    CUSTOMERS,
    GEOLOCATION,
    ITEMS,
    CUSTOMER_UNIQUE_ID,
    PURCHASED_AT,
)
from martwright.plans.reports.deliveries import get_deliveries_with_location
from martwright.plans.star.tables import FACT_ORDERS
from martwright.session import run_concurrently
from martwright.sources.lake import Lake, Table, publish

# The raw columns in which a hot key can skew a join or an aggregation.
HOT_KEY_COLUMNS = {
    ITEMS: ["seller_id", "product_id"],
    CUSTOMERS: [CUSTOMER_UNIQUE_ID],
    GEOLOCATION: ["geolocation_zip_code_prefix"],
}

# 2^14 registers take about 8 kB and have a standard error of 0.8%.
SKETCH_BITS = 14


def estimate_delivery_quantiles(
    deliveries: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Estimate p50, p90 and p99 delivery days per city, with rank error up to 1 / ``accuracy``."""
    estimates = summarise(
        deliveries.dropna(subset=["delivery_days"]),
        ["city", "state"],
        orders="count(*)",
        days=f"percentile_approx(double(delivery_days), array(0.5, 0.9, 0.99), {accuracy})",
    )
    return estimates.selectExpr(
        "city",
        "state",
        "orders",
        "days[0] p50_days",
        "days[1] p90_days",
        "days[2] p99_days",
    )


def approx_city_delivery_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each city's median, 90th and 99th percentile of delivery days."""
    return estimate_delivery_quantiles(
        get_deliveries_with_location(Lake(spark, data_dir))
    )


def sketch_buyers(orders: DataFrame) -> DataFrame:
    """Count orders and build a HyperLogLog sketch of buyers per state and month."""
    return summarise(
        orders.dropna(subset=[CUSTOMER_UNIQUE_ID, "customer_state", PURCHASED_AT]),
        [F.col("customer_state").alias("state"), month_of(PURCHASED_AT).alias("month")],
        orders="count(*)",
        buyers=f"hll_sketch_agg(xxhash64({CUSTOMER_UNIQUE_ID}), {SKETCH_BITS})",
    )


BUYER_SKETCHES = Table(
    "buyer_sketches",
    "state string, month date, orders bigint, buyers binary",
    sketch_buyers,
    [FACT_ORDERS],
)


def approx_distinct_customers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the buyer sketches and merge them into a state and month cube; null means "all"."""
    sketches = publish(BUYER_SKETCHES, spark, data_dir, out_dir)
    return sketches.cube("state", "month").agg(
        F.sum("orders").alias("orders"),
        F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("customers"),
    )


def frequent_values(
    rows: DataFrame, columns: Sequence[str], one_in: int = 200
) -> DataFrame:
    """Find the values that account for at least 1 / ``one_in`` of their column's non-null rows.

    The first pass finds a bounded candidate set with no false negatives (Misra and Gries, 1982).
    The second counts only the candidates individually, so the long tail is never shuffled.
    """
    values = rows.unpivot([], list(columns), "column_name", "key_value").dropna()

    def find_candidates(column: str) -> list[str]:
        return rows.dropna(subset=[column]).freqItems([column], 0.8 / one_in).first()[0]

    candidates = run_concurrently(
        rows.sparkSession, *[partial(find_candidates, column) for column in columns]
    )
    is_candidate = F.col("key_value").isin(sorted(set().union(*candidates)))
    counts = summarise(
        values,
        ["column_name", F.when(is_candidate, F.col("key_value")).alias("key_value")],
        estimated_rows="count(*)",
    )
    return (
        counts.selectExpr(
            "*", "sum(estimated_rows) OVER (PARTITION BY column_name) AS total"
        )
        .where(f"key_value IS NOT NULL AND estimated_rows * {one_in} >= total")
        .drop("total")
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sellers, products, buyers and zip prefixes in at least 0.5% of their bronze rows."""
    lake = Lake(spark, data_dir)
    tasks = [
        partial(frequent_values, lake.read(dataset.bronze), columns)
        for dataset, columns in HOT_KEY_COLUMNS.items()
    ]
    return union_by_name(run_concurrently(spark, *tasks))
