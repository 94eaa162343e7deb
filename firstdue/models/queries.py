"""Scoring and segmentation queries. Scoring models train on the years before the as-of year."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from firstdue.functions.columns import HOLDING_KEYS
from firstdue.models import anomalies, backtest, default_scores, segments
from firstdue.plans.options import DEFAULTS, Options


def fpd_score(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Train and save an origination-time first payment default model; score this year's loans."""
    run = options.screening(spark, data_dir)
    return default_scores.score_newer_loans(
        default_scores.FPD_MODEL,
        default_scores.fpd_examples(run.fpd_result),
        cutoff=date(run.config.as_of.year, 1, 1),
        folder=run.warehouse.path("fpd_models"),
    ).select(*HOLDING_KEYS, "label", "score")


def fpd_score_backtest(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Compare predicted and actual first payment defaults of this year's loans by score decile."""
    return backtest.score_bands(fpd_score(spark, data_dir, options))


def never_pay_score(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Train and save a never pay model; score this year's first payment defaulters."""
    run = options.screening(spark, data_dir)
    return default_scores.score_newer_loans(
        default_scores.NEVER_PAY_MODEL,
        default_scores.never_pay_examples(
            run.default_mart, run.conform_history, run.config, run.hot_holdings
        ),
        cutoff=date(run.config.as_of.year, 1, 1),
        folder=run.warehouse.path("never_pay_models"),
    ).select(*HOLDING_KEYS, "label", "early_dpd", "score")


def repayment_segments(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Cluster holdings into five segments by their arrears in the first four payment periods."""
    run = options.screening(spark, data_dir)
    profiles = segments.repayment_profiles(
        run.fpd_result, run.conform_history, run.hot_holdings
    )
    return segments.repayment_segments(profiles)


def origination_anomalies(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Rank all loans by how anomalous their amount, due date, holders and borrowing velocity are."""
    run = options.screening(spark, data_dir).share("portfolio_build")
    features = anomalies.build_origination_features(
        run.portfolio_build, run.hot_customers
    )
    return anomalies.origination_anomalies(features)
