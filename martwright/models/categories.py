"""Suggest categories for uncategorised products."""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import Imputer, IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.models.training import train_pipeline
from martwright.plans.marketplace import PRODUCTS, UNKNOWN_CATEGORY
from martwright.session import checkpoint
from martwright.sources.files import Location
from martwright.sources.lake import Lake

# Categorised products whose id ends in one of these characters are held out for evaluation.
HELD_OUT = "right(product_id, 1) IN ('0', '1', '2')"


def suggest_categories(products: DataFrame, model_dir: Location) -> DataFrame:
    """Predict a category for each uncategorised or held-out product from seven numeric features.

    The log-transformed features are roughly normal within a category, so Gaussian naive Bayes fits
    them well and needs only one pass. Values of 0 or less are treated as missing.
    """
    features_df = checkpoint(
        products.dropna(subset=["product_id"]).selectExpr(
            "product_id",
            f"nullif(product_category_name, '{UNKNOWN_CATEGORY}') AS known_category",
            *[f"ln({name}) AS {name}" for name in PRODUCTS.parsers],
        )
    )
    needs_prediction = F.expr(f"known_category IS NULL OR {HELD_OUT}")
    train_df = features_df.where(~needs_prediction)
    inference_df = features_df.where(needs_prediction).withColumnRenamed(
        "known_category", "truth"
    )

    variance_checks = [f"min({name}) < max({name})" for name in PRODUCTS.parsers]
    majority_class, *has_variance = train_df.selectExpr(
        "mode(known_category, true)", *variance_checks
    ).first()
    feature_cols = [
        name for name, informative in zip(PRODUCTS.parsers, has_variance) if informative
    ]
    if feature_cols:
        imputed_cols = [f"filled_{name}" for name in feature_cols]
        stages = [
            StringIndexer(inputCol="known_category", outputCol="label"),
            Imputer(inputCols=feature_cols, outputCols=imputed_cols),
            VectorAssembler(inputCols=imputed_cols, outputCol="features"),
            NaiveBayes(modelType="gaussian"),
        ]
        model = train_pipeline(stages, train_df, model_dir)
        labels = model.stages[0].labels
        label_decoder = IndexToString(
            inputCol="prediction", outputCol="best", labels=labels
        )
        scored_df = label_decoder.transform(model.transform(inference_df))
    else:
        scored_df = inference_df.withColumn("best", F.lit(majority_class))
    return scored_df.selectExpr(
        "product_id", "truth AS known_category", "string(best) AS suggested_category"
    )


def impute_product_category(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Suggest a category for uncategorised products from their size, weight and listing."""
    products = Lake(spark, data_dir).get(PRODUCTS.silver)
    return suggest_categories(
        products, Lake(spark, out_dir).root / "product_category/model"
    )
