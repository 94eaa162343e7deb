"""A quality classifier: kernel ridge regression on text statistics, with calibrated scores.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel with a linear model
of fixed dimension. The normal equations are aggregated across partitions over all labelled rows,
and only the resulting system is solved on the driver. Isotonic regression on leave-one-out scores
then calibrates the ridge scores to probabilities.

Scores depend only on the text. Null text is scored as an empty string. Unlabelled examples are
ignored, duplicates count once per occurrence, and tied scores get the same probability. With no
training examples, every score is 0.5.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firstdue.llm.frames import sum_over_partitions
from firstdue.llm.runtime import prepare_workers
from firstdue.llm.signals import text_counts, text_ratios
from firstdue.sources.scratch import ScratchFolder

CALIBRATION_STEPS = 1000

# Clip z-scores to this bound, since the kernel cannot extrapolate far from the training data.
_MAX_Z_SCORE = 6.0


def text_statistics(docs: DataFrame, *keep_cols: str) -> DataFrame:
    """Return `keep_cols` and a `statistics` array computed from each row's `text`."""
    values = F.array(F.log1p("n_words"), *text_ratios().values())
    counts = docs.select(F.struct(*keep_cols).alias("row"), text_counts("text"))
    return counts.select("row.*", values.alias("statistics"))


@dataclass(frozen=True)
class FourierFeatures:
    """A feature map whose inner products approximate a Gaussian kernel on standardised values."""

    mean: np.ndarray
    deviation: np.ndarray
    frequencies: np.ndarray

    def __call__(self, statistics: pa.Array) -> np.ndarray:
        """Return one feature row per statistics array. The last feature is the intercept, 1."""
        values = statistics.flatten().to_numpy().reshape(len(statistics), -1)
        z_scores = ((values - self.mean) / self.deviation).clip(
            -_MAX_Z_SCORE, _MAX_Z_SCORE
        )
        angles = z_scores @ self.frequencies
        features = np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(
            angles.shape[1]
        )
        return np.hstack([features, np.ones((len(features), 1))])


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted model. Calibration maps ridge scores at `knots` to `probabilities` of label 1."""

    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray

    def score(self, statistics: Column | str) -> Column:
        """Predict the probability of label 1 from the output of `text_statistics`."""
        prepare_workers(SparkSession.active())

        @F.arrow_udf("double")
        def predict_probability(values: pa.Array) -> pa.Array:
            ridge_scores = self.features(values) @ self.weights
            return pa.array(np.interp(ridge_scores, self.knots, self.probabilities))

        return predict_probability(statistics)

    def to_json(self) -> str:
        """Serialize the model to JSON for reuse in later runs."""
        return json.dumps(asdict(self), default=np.ndarray.tolist)

    @classmethod
    def from_json(cls, text: str) -> QualityClassifier:
        """Deserialize a model written by `to_json`."""
        fields = json.loads(text)
        features = FourierFeatures(
            **{k: np.array(v) for k, v in fields.pop("features").items()}
        )
        return cls(
            features, **{name: np.array(values) for name, values in fields.items()}
        )


def fit_classifier(
    examples: DataFrame,
    num_frequencies: int = 128,
    bandwidth: float = 3.0,
    l2_penalty: float = 0.1,
    seed: int = 0,
) -> QualityClassifier:
    """Fit a classifier on the `statistics` of all rows whose `label` is 0 or 1.

    Args:
        num_frequencies: Number of random frequencies, each of which produces two features.
        bandwidth: Kernel bandwidth, in standard deviations of the statistics.
        l2_penalty: Ridge penalty on the squared weights.
    """
    spark = examples.sparkSession
    prepare_workers(spark)
    label = F.col("label").cast("double")
    with ScratchFolder(spark) as folder:
        examples = folder.store(
            examples.filter(label.isin(0, 1)).select("statistics", label)
        )
        features = _sample_fourier_features(examples, num_frequencies, bandwidth, seed)
        num_features = 2 * num_frequencies + 1

        def compute_normal_equations(batch: pa.RecordBatch) -> np.ndarray:
            design = features(batch["statistics"])
            return design.T @ np.column_stack([design, batch["label"].to_numpy()])

        sums = sum_over_partitions(
            examples, compute_normal_equations, (num_features, num_features + 1)
        )
        # Avoid `inv`: the multithreaded LU in some OpenBLAS builds deadlocks after a fork.
        eigenvalues, eigenvectors = np.linalg.eigh(sums[:, :-1])
        inverse = eigenvectors / (eigenvalues.clip(0) + l2_penalty) @ eigenvectors.T
        weights = inverse @ sums[:, -1]

        @F.arrow_udf("double")
        def predict_leave_one_out(statistics: pa.Array, labels: pa.Array) -> pa.Array:
            design = features(statistics)
            leverage = np.einsum("ij,ij->i", design @ inverse, design)
            return pa.array(
                (design @ weights - leverage * labels.to_numpy()) / (1 - leverage)
            )

        score = F.greatest(
            F.least(predict_leave_one_out("statistics", "label"), F.lit(2)), F.lit(-1)
        )
        score_bin = F.round(score * CALIBRATION_STEPS) / CALIBRATION_STEPS
        bins = examples.select(score_bin.alias("step"), "label").groupBy("step")
        histogram = bins.agg(F.sum("label"), F.count("*")).collect()
    return QualityClassifier(
        features, weights, *fit_isotonic(sorted(map(tuple, histogram)))
    )


def fit_isotonic(
    histogram: list[tuple[float, float, int]],
) -> tuple[np.ndarray, np.ndarray]:
    """Run the pool adjacent violators algorithm on ascending (score, positives, count) bins.

    Returns each pool's minimum and maximum score, and the pool's positive rate at both.
    """
    pools: list[tuple[float, float, float, int]] = []
    for max_score, positives, count in histogram or [(0.0, 1.0, 2)]:
        min_score = max_score
        while pools and pools[-1][2] * count >= positives * pools[-1][3]:
            min_score, _, prev_positives, prev_count = pools.pop()
            positives, count = positives + prev_positives, count + prev_count
        pools.append((min_score, max_score, positives, count))
    positive_rates = {
        score: positives / size
        for *bounds, positives, size in pools
        for score in bounds
    }
    return np.array(list(positive_rates)), np.array(list(positive_rates.values()))


def _sample_fourier_features(
    examples: DataFrame, num_frequencies: int, bandwidth: float, seed: int
) -> FourierFeatures:
    stat_cols = [F.col("statistics")[index] for index in range(len(text_ratios()) + 1)]
    moments = examples.agg(
        F.array(*map(F.avg, stat_cols)), F.array(*map(F.stddev_pop, stat_cols))
    )
    mean, stddev = np.nan_to_num(np.array(moments.first(), float))
    frequencies = np.random.default_rng(seed).normal(
        0, 1 / bandwidth, (len(stat_cols), num_frequencies)
    )
    return FourierFeatures(mean, np.where(stddev > 1e-9, stddev, 1.0), frequencies)
