"""Train, save and apply the logistic regression models used for default scoring."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firstdue.sources import files

log = logging.getLogger(__name__)

UNKNOWN = "unknown"

# Prior standard deviation of each coefficient, in log-odds. A category needs a few dozen
# observations before its score can differ much from those of other categories.
PRIOR_STDDEV = 0.5


@dataclass(frozen=True)
class Classifier:
    """L2-regularized logistic regression of a 0/1 `label` on nullable feature columns.

    With a few dozen features, iteratively reweighted least squares (IRLS) needs a tenth as many
    passes over the training data as a gradient method.
    """

    categories: tuple[str, ...]
    numbers: tuple[str, ...]

    def fit(self, examples: DataFrame, model_dir: str) -> str:
        """Train on all `examples`, save a new model version in `model_dir`, and return its path."""
        # A pseudocount of 0.5 per class keeps the fit defined for single-class or empty input.
        prior = examples.sparkSession.range(0, 2, numPartitions=1).select(
            F.col("id").alias("label"), F.lit(0.5).alias("weight")
        )
        weighted = examples.withColumn("weight", F.lit(1.0))
        train_df = self._filled(weighted.unionByName(prior, allowMissingColumns=True))
        path = files.join(model_dir, f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}")
        self._pipeline(_compute_reg_param(train_df)).fit(train_df).save(path)
        log.info("stored the model in %s", path)
        return path

    def score(self, df: DataFrame, path: str) -> DataFrame:
        """Add the saved model's predicted probability of label 1 as `score`."""
        return (
            PipelineModel.load(path)
            .transform(self._filled(df))
            .select(*df.columns, "score")
        )

    def _filled(self, df: DataFrame) -> DataFrame:
        return df.fillna(UNKNOWN, self.categories).fillna(0, self.numbers)

    def _pipeline(self, reg_param: float) -> Pipeline:
        index_cols = [f"{name}_index" for name in self.categories]
        one_hot_cols = [f"{name}_level" for name in self.categories]
        return Pipeline(
            stages=[
                StringIndexer(
                    inputCols=list(self.categories),
                    outputCols=index_cols,
                    handleInvalid="keep",
                ),
                OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols),
                VectorAssembler(
                    inputCols=[*one_hot_cols, *self.numbers], outputCol="features"
                ),
                GeneralizedLinearRegression(
                    family="binomial",
                    weightCol="weight",
                    predictionCol="score",
                    regParam=reg_param,
                    tol=1e-3,
                ),
            ]
        )


def _compute_reg_param(train_df: DataFrame) -> float:
    """Convert `PRIOR_STDDEV` to `regParam`, given that Spark divides loss by total label variance."""
    weight = F.col("weight")
    total_weight, positive_weight = train_df.agg(
        F.sum(weight), F.sum(weight * F.col("label"))
    ).first()
    variance = positive_weight * (1 - positive_weight / total_weight)
    return 1 / (variance * PRIOR_STDDEV**2)
