"""Predict low review scores for orders and classify review text as complaints."""

from __future__ import annotations

from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.text import words
from martwright.models.training import (
    CUTOFF,
    Features,
    before,
    estimate_risk,
    train_pipeline,
)
from martwright.operators.aggregates import summarise
from martwright.plans.marketplace import (
    ITEMS,
    LATE,
    IS_POOR_REVIEW,
    ESTIMATED_DELIVERY_AT,
    PURCHASED_AT,
    DELIVERED_AT,
    REVIEWS,
)
from martwright.plans.star.tables import DIM_REVIEWS, ORDERS_ENRICHED
from martwright.session import checkpoint
from martwright.sources.lake import Lake

ORDER_OUTCOME_FEATURES = Features(
    numbers={
        "late": LATE,
        "days_late": f"log1p(greatest(datediff({DELIVERED_AT}, {ESTIMATED_DELIVERY_AT}), 0))",
        "days_waited": f"log1p(greatest(datediff({DELIVERED_AT}, {PURCHASED_AT}), 0))",
        "never_arrived": f"{DELIVERED_AT} IS NULL",
        "units": "ln(items)",
        "several_sellers": "sellers > 1",
        "freight_share": "nanvl(freight / (freight + price), 0)",
    },
    categories=["order_status"],
)

WORD_BUCKETS = 2**17


def predict_low_review(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    cutoff: str = CUTOFF,
) -> DataFrame:
    """Predict the risk of a review score <= 2 for orders from ``cutoff`` on, reviewed or not."""
    lake = Lake(spark, data_dir)
    order_totals = summarise(
        lake.get(ITEMS.silver),
        ["order_id"],
        items="count(*)",
        sellers="count(DISTINCT seller_id)",
        price="sum(price)",
        freight="sum(freight_value)",
    )
    orders = lake.get(ORDERS_ENRICHED).join(order_totals, "order_id", "left")
    orders = orders.join(lake.get(DIM_REVIEWS), "order_id", "left")
    label_sql = f"{IS_POOR_REVIEW} AS is_low"
    orders = checkpoint(
        ORDER_OUTCOME_FEATURES.select(orders, "order_id", PURCHASED_AT, label_sql)
    )

    before_cutoff = before(PURCHASED_AT, cutoff)
    train_df = orders.where(before_cutoff).dropna(subset=["is_low"])
    scored = estimate_risk(
        ORDER_OUTCOME_FEATURES.stages(train_df),
        train_df.selectExpr("*", "double(is_low) AS label"),
        orders.where(~before_cutoff),
        Lake(spark, out_dir).root / "low_review/model",
        regParam=0.003,
    )
    return scored.selectExpr("order_id", "is_low", "risk AS low_risk")


def tokenise_reviews(reviews: DataFrame) -> DataFrame:
    """Tokenise each review's title and message into ``words``, dropping reviews with neither."""
    text = F.concat_ws(" ", "review_comment_title", "review_comment_message")
    return reviews.dropna(
        "all", subset=["review_comment_title", "review_comment_message"]
    ).select(
        *REVIEWS.key,
        "review_creation_date",
        F.expr(IS_POOR_REVIEW).alias("is_complaint"),
        words(text).alias("words"),
    )


def review_text_sentiment(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    cutoff: str = CUTOFF,
) -> DataFrame:
    """Predict a complaint probability from the text of each review written from ``cutoff`` on."""
    reviews = (
        Lake(spark, data_dir)
        .get(REVIEWS.silver)
        .dropna(subset=["review_comment_message"])
    )
    reviews = checkpoint(tokenise_reviews(reviews))
    before_cutoff = before("review_creation_date", cutoff)
    stages = [
        HashingTF(inputCol="words", outputCol="counts", numFeatures=WORD_BUCKETS),
        Normalizer(inputCol="counts", outputCol="features"),
    ]
    scored = estimate_risk(
        stages,
        reviews.where(before_cutoff).selectExpr(
            "words", "double(is_complaint) AS label"
        ),
        reviews.where(~before_cutoff),
        Lake(spark, out_dir).root / "review_sentiment/model",
        regParam=0.0003,
        standardization=False,
    )
    return scored.selectExpr(*REVIEWS.key, "is_complaint", "risk AS complaint_score")
