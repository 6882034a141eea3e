"""Predict delivery duration and late-delivery risk at purchase time."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.functions.dates import month_of, seconds_between
from martwright.models.training import (
    CUTOFF,
    Features,
    before,
    estimate_risk,
    train_pipeline,
)
from martwright.operators.aggregates import summarise
from martwright.operators.joins import lookup_join
from martwright.plans.marketplace import (
    APPROVED_AT,
    DISPATCHED_AT,
    ITEMS,
    LATE,
    PAYMENTS,
    PRODUCTS,
    ESTIMATED_DELIVERY_AT,
    PURCHASED_AT,
    SELLERS,
)
from martwright.plans.reports.places import build_item_routes, compute_zip_centroids
from martwright.plans.star.tables import ORDERS_ENRICHED, delivered_orders
from martwright.session import checkpoint
from martwright.sources.lake import Lake, Table

# Huber loss threshold: larger log-scale residuals are penalised linearly, so an outlier such as a
# mistyped year cannot dominate the fit. Each iteration is weighted by the previous one's residuals.
TYPICAL_ERROR = 0.5
REWEIGHTING_ITERATIONS = 2

# Smooth each seller's pace towards the global mean with a prior worth this many orders.
PRIOR_PACE_WEIGHT = 2

PURCHASE_FEATURES = Features(
    numbers={
        "promise": f"log1p(greatest(datediff({ESTIMATED_DELIVERY_AT}, {PURCHASED_AT}), 0))",
        "no_promise": f"{ESTIMATED_DELIVERY_AT} IS NULL",
        "distance": "log1p(farthest_km / 300)",
        "no_distance": "farthest_km IS NULL",
        "interstate": "crosses_states",
        "weight": "log1p(greatest(grams, 0))",
        "no_weight": "grams IS NULL",
        "units": "ln(items)",
        "pace": "slowest_pace",
        "no_pace": "slowest_pace IS NULL",
    },
    categories=["customer_state", "main_payment_type"],
)

SELLER_PACE = Table("seller_pace", "seller_id string, month date, pace double")


def seller_pace(shipments: DataFrame) -> DataFrame:
    """Compute the smoothed mean ``handling`` over prior months, per seller and active ``month``.

    A leave-one-out mean would leak the target: for a large seller, the mean of all other orders is
    lowest precisely for the slowest orders.
    """
    monthly_df = checkpoint(
        summarise(
            shipments,
            ["seller_id", "month"],
            spent="sum(handling)",
            timed="count(handling)",
        )
    )
    global_mean = monthly_df.selectExpr("try_divide(sum(spent), sum(timed))").scalar()
    prior_months = Window.partitionBy("seller_id").orderBy("month")
    prior_months = prior_months.rowsBetween(Window.unboundedPreceding, -1)
    total, count = (
        F.coalesce(F.sum(name).over(prior_months), F.lit(0))
        for name in ("spent", "timed")
    )
    smoothed_mean = (total + PRIOR_PACE_WEIGHT * global_mean) / (
        count + PRIOR_PACE_WEIGHT
    )
    return monthly_df.withColumn("pace", smoothed_mean)


def _with_slowest_seller_pace(
    orders: DataFrame, items: DataFrame, output_lake: Lake, cutoff: str
) -> DataFrame:
    """Write the seller pace table from pre-cutoff orders and return ``slowest_pace`` per order."""
    days = seconds_between(F.col(APPROVED_AT), F.col(DISPATCHED_AT)) / 86400
    log_handling_days = F.when(
        before(PURCHASED_AT, cutoff) & (days >= 0), F.log1p(days)
    )
    handling_times = orders.select(
        "order_id",
        month_of(PURCHASED_AT).alias("month"),
        log_handling_days.alias("handling"),
    )
    order_sellers = items.select("order_id", "seller_id").dropna().distinct()
    shipments = lookup_join(order_sellers, handling_times, "order_id", "inner")
    output_lake.replace(SELLER_PACE, seller_pace(shipments))
    shipments_with_pace = lookup_join(
        shipments, output_lake.read(SELLER_PACE), ["seller_id", "month"]
    )
    return summarise(shipments_with_pace, ["order_id"], slowest_pace="max(pace)")


def build_delivery_features(
    source_lake: Lake, output_lake: Lake, cutoff: str
) -> DataFrame:
    """Build the targets and purchase-time features for each delivery with a known duration."""
    source_lake.pin(ORDERS_ENRICHED, ITEMS.silver)
    orders = delivered_orders(source_lake.get(ORDERS_ENRICHED)).dropna(
        subset=["delivery_days"]
    )
    items = source_lake.get(ITEMS.silver)
    routes = build_item_routes(
        items,
        orders,
        source_lake.get(SELLERS.silver),
        compute_zip_centroids(source_lake),
    )
    product_weights = source_lake.get(PRODUCTS.silver).select(
        "product_id", "product_weight_g"
    )
    shipping_features = summarise(
        lookup_join(routes, product_weights, "product_id"),
        ["order_id"],
        items="count(*)",
        grams="max(product_weight_g)",
        farthest_km="max(distance_km)",
        crosses_states="bool_or(seller_state <> customer_state)",
    )
    payments = summarise(
        source_lake.get(PAYMENTS.silver),
        ["order_id"],
        main_payment_type="max(struct(payment_value, payment_type)).payment_type",
    )
    for features_df in (
        shipping_features,
        payments,
        _with_slowest_seller_pace(orders, items, output_lake, cutoff),
    ):
        orders = orders.join(features_df, "order_id", "left")
    target_cols = ["delivery_days", f"{LATE} AS is_late"]
    return checkpoint(
        PURCHASE_FEATURES.select(orders, "order_id", PURCHASED_AT, *target_cols)
    )


def predict_delivery_days(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    cutoff: str = CUTOFF,
) -> DataFrame:
    """Return actual and predicted days for each delivery ordered on or after ``cutoff``.

    Fits a robust ridge regression on log-transformed delivery days.
    """
    output_lake = Lake(spark, out_dir).within("delivery_days")
    orders = build_delivery_features(Lake(spark, data_dir), output_lake, cutoff)
    is_train = before(PURCHASED_AT, cutoff)
    train_df = orders.where(is_train).selectExpr(
        "*", "log1p(delivery_days) AS label", "1D AS trust"
    )
    regression = LinearRegression(solver="normal", regParam=0.003, weightCol="trust")
    stages = [*PURCHASE_FEATURES.stages(train_df), regression]
    huber_weight = TYPICAL_ERROR / F.greatest(
        F.expr("abs(label - prediction)"), F.lit(TYPICAL_ERROR)
    )
    for _ in range(0 if train_df.isEmpty() else REWEIGHTING_ITERATIONS):
        fitted_df = Pipeline(stages=stages).fit(train_df).transform(train_df)
        train_df = fitted_df.withColumn("trust", huber_weight).select(*train_df.columns)
    model = train_pipeline(stages, train_df, output_lake.root / "model")

    test_df = orders.where(~is_train)
    scored_df = (
        model.transform(test_df)
        if model
        else test_df.withColumn("prediction", F.col("promise"))
    )
    days_expr = "greatest(expm1(prediction), 0) AS predicted_days"
    return scored_df.selectExpr("order_id", "delivery_days", days_expr)


def predict_late_delivery(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    cutoff: str = CUTOFF,
) -> DataFrame:
    """Return the late flag and predicted risk for each delivery ordered on or after ``cutoff``."""
    output_lake = Lake(spark, out_dir).within("late_delivery")
    orders = build_delivery_features(Lake(spark, data_dir), output_lake, cutoff).dropna(
        subset=["is_late"]
    )
    is_train = before(PURCHASED_AT, cutoff)
    train_df = orders.where(is_train).selectExpr("*", "double(is_late) AS label")
    stages = PURCHASE_FEATURES.stages(train_df)
    model_dir = output_lake.root / "model"
    scored_df = estimate_risk(
        stages, train_df, orders.where(~is_train), model_dir, regParam=0.001
    )
    return scored_df.selectExpr("order_id", "is_late", "risk AS late_risk")
