"""Forecast daily orders per state using a top-down approach.

Most states have too few daily orders to estimate their own trend or weekly seasonality. Both are
fitted on the whole marketplace, and the forecast is allocated by each state's share of orders.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.models.training import CUTOFF
from martwright.operators.aggregates import summarise
from martwright.plans.marketplace import PURCHASED_AT
from martwright.plans.star.tables import FACT_ORDERS
from martwright.session import checkpoint
from martwright.sources.lake import Lake

# Trend, seasonality and state shares use all weeks, exponentially weighted with this half-life.
HALF_LIFE_WEEKS = 13

# The trend fit starts after this share of weighted orders, skipping outliers like a mistyped year.
OUTLIER_SHARE = 0.001


def _weighted_median(values: np.ndarray, weights: np.ndarray) -> float:
    order = np.argsort(values)
    return values[order][np.searchsorted(np.cumsum(weights[order]), weights.sum() / 2)]


def forecast_weeks(history: np.ndarray, weeks_ahead: int) -> np.ndarray:
    """Forecast ``weeks_ahead`` weeks from a matrix of order counts by week and weekday.

    The trend is a weighted median of the slopes at lags of 1, 2, 4, ... weeks (a variant of the
    Theil-Sen estimator), so it is robust to outliers such as a promotion week.
    """
    weights = 0.5 ** (np.arange(len(history))[::-1] / HALF_LIFE_WEEKS)
    seasonality = weights @ history
    cumulative_orders = np.cumsum(weights * history.sum(axis=1))
    if not seasonality.any():
        return np.zeros((weeks_ahead, 7))
    first_week = np.searchsorted(
        cumulative_orders, OUTLIER_SHARE * cumulative_orders[-1], "right"
    )
    totals, weights = history[first_week:].sum(axis=1), weights[first_week:]
    weeks, slope = np.arange(len(totals)), 0.0
    if len(weeks) > 3:
        lags = [1 << power for power in range((len(weeks) - 1).bit_length())]
        slopes = np.concatenate([(totals[lag:] - totals[:-lag]) / lag for lag in lags])
        slope = _weighted_median(
            slopes, np.concatenate([weights[:-lag] * lag for lag in lags])
        )
    intercept = _weighted_median(totals - slope * weeks, weights)
    levels = intercept + slope * (len(weeks) + np.arange(weeks_ahead))
    return np.outer(np.maximum(levels, 0), seasonality / seasonality.sum())


def forecast_orders(
    orders: DataFrame, start: str = CUTOFF, weeks_ahead: int = 4
) -> DataFrame:
    """Forecast daily orders per state from ``start`` onwards, using only earlier orders."""
    start_date = F.lit(start).cast("date")
    order_days = orders.select(
        F.col("customer_state").alias("state"),
        F.datediff(PURCHASED_AT, start_date).alias("ahead"),
    )
    daily_counts = checkpoint(
        summarise(order_days.dropna(), ["state", "ahead"], orders="count(*)")
    )
    weight = F.col("orders") * F.pow(2, F.col("ahead") / (7 * HALF_LIFE_WEEKS))
    history_df = daily_counts.where("ahead < 0").withColumn("weight", weight)
    totals = summarise(
        history_df, ["ahead"], orders="sum(orders)", weight="sum(weight)"
    ).collect()
    history = np.zeros(-7 * (min((row.ahead for row in totals), default=-1) // 7))
    for row in totals:
        history[row.ahead] = row.orders
    forecast = forecast_weeks(history.reshape(-1, 7), weeks_ahead)

    total_weight = sum(row.weight for row in totals) or 1.0
    state_shares = summarise(
        history_df, ["state"], share=f"sum(weight) / {total_weight!r}D"
    )
    forecast_df = state_shares.select(
        "*", F.posexplode(F.lit(forecast.ravel())).alias("ahead", "expected")
    )
    return forecast_df.join(daily_counts, ["state", "ahead"], "left").select(
        "state",
        F.date_add(start_date, "ahead").alias("day"),
        F.coalesce("orders", F.lit(0)).alias("actual_orders"),
        (F.col("share") * F.col("expected")).alias("forecast_orders"),
    )


def forecast_daily_orders(
    spark: SparkSession, data_dir: str, *, start: str = CUTOFF
) -> DataFrame:
    """Forecast four weeks of daily orders for every state, alongside the actual counts."""
    return forecast_orders(Lake(spark, data_dir).get(FACT_ORDERS), start)
