"""Train models on historical data, save them, and score with the saved models."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.sources.files import Location

log = logging.getLogger(__name__)

# Models train on data before this date and score data on or after it.
CUTOFF = "2023-10-01"

CATEGORY_BUCKETS = 256


def before(timestamp_col: str, cutoff: str) -> Column:
    """Return the predicate ``timestamp_col < cutoff`` (yyyy-MM-dd); null for a null timestamp."""
    return F.col(timestamp_col) < F.lit(cutoff).cast("timestamp_ntz")


@dataclass(frozen=True)
class Features:
    """A model's feature specification: numeric SQL expressions and categorical columns."""

    numbers: Mapping[str, str]
    categories: Sequence[str]

    def select(self, df: DataFrame, *passthrough: str) -> DataFrame:
        """Select only the features and the ``passthrough`` SQL expressions, to prevent leakage."""
        numeric_exprs = [
            f"double({sql}) AS {name}" for name, sql in self.numbers.items()
        ]
        return df.selectExpr(*passthrough, *self.categories, *numeric_exprs)

    def stages(self, train_df: DataFrame) -> list[Transformer]:
        """Build stages that impute numeric nulls with ``train_df`` means and assemble ``features``.

        Categorical columns are hashed, which bounds the vector size and handles unseen values.
        """
        means = train_df.agg(*map(F.avg, self.numbers)).fillna(0).first()
        imputed = {
            f"filled_{name}": f"coalesce({name}, {mean!r}D)"
            for name, mean in zip(self.numbers, means)
        }
        imputed_sql = ", ".join(f"{sql} AS {name}" for name, sql in imputed.items())
        return [
            SQLTransformer(statement=f"SELECT *, {imputed_sql} FROM __THIS__"),
            FeatureHasher(
                inputCols=list(self.categories),
                outputCol="hashed",
                numFeatures=CATEGORY_BUCKETS,
            ),
            VectorAssembler(inputCols=[*imputed, "hashed"], outputCol="features"),
        ]


def train_pipeline(
    stages: Sequence[Transformer | Estimator], train_df: DataFrame, model_dir: Location
) -> PipelineModel | None:
    """Fit, save and reload a pipeline model. Return ``None`` if ``train_df`` is empty."""
    if train_df.isEmpty():
        log.warning("nothing to learn from for %s", model_dir)
        return None
    Pipeline(stages=list(stages)).fit(train_df).write().overwrite().save(model_dir.uri)
    return PipelineModel.load(model_dir.uri)


def estimate_risk(
    stages: Sequence[Transformer],
    train_df: DataFrame,
    scoring_df: DataFrame,
    model_dir: Location,
    **params: float,
) -> DataFrame:
    """Fit a classifier on a 0/1 ``label`` and add its probability to ``scoring_df`` as ``risk``.

    ``params`` are passed to ``LogisticRegression``. Without training data, ``risk`` is 0.5.
    """
    classifier = LogisticRegression(family="binomial", maxIter=20, tol=1e-4, **params)
    model = train_pipeline([*stages, classifier], train_df, model_dir)
    if model is None:
        return scoring_df.withColumn("risk", F.lit(0.5))
    return model.transform(scoring_df).withColumn(
        "risk", vector_to_array("probability")[1]
    )
