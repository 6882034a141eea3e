"""Segment customers by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.models.training import train_pipeline
from martwright.operators.aggregates import summarise
from martwright.plans.reports.customers import compute_rfm_metrics
from martwright.plans.star.tables import FACT_ORDERS
from martwright.session import checkpoint
from martwright.sources.lake import Lake, Table

RFM_COLUMNS = ("recency_days", "orders", "spent_cents")

SEGMENT_CENTRES = Table(
    "segment_centres",
    "segment int, persons bigint, recency_days double, orders double, spent_cents double",
)


def segment_buyers(
    rfm_metrics: DataFrame, output_lake: Lake, num_segments: int = 5
) -> DataFrame:
    """Assign each customer a ``segment`` by k-means on log-transformed, standardised RFM metrics.

    Also saves the model and the segment centroids, converted back to the original units.
    """
    log_features = array_to_vector(F.array(*map(F.log1p, RFM_COLUMNS)))
    customers = checkpoint(rfm_metrics).withColumn("logarithms", log_features)
    stages = [
        StandardScaler(inputCol="logarithms", outputCol="features", withMean=True),
        KMeans(k=num_segments, predictionCol="segment", maxIter=50, tol=0.01, seed=1),
    ]
    model = train_pipeline(stages, customers, output_lake.root / "model")
    segmented = (
        model.transform(customers)
        if model
        else customers.withColumn("segment", F.lit(0))
    )
    centroids = {name: f"expm1(avg(log1p({name})))" for name in RFM_COLUMNS}
    output_lake.replace(
        SEGMENT_CENTRES,
        summarise(segmented, ["segment"], persons="count(*)", **centroids),
    )
    return segmented.select(*rfm_metrics.columns, "segment")


def customer_segments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Group customers into five segments of similar recency, frequency and spend."""
    rfm_metrics = compute_rfm_metrics(Lake(spark, data_dir).get(FACT_ORDERS))
    return segment_buyers(rfm_metrics, Lake(spark, out_dir).within("customer_segments"))
