"""Scoring models for first payment default (FPD) at origination, and for never pay after an FPD."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firstdue.config import ScreeningConfig
from firstdue.functions.columns import HOLDING_KEYS, all_not_null, clamp
from firstdue.functions.dates import days_since
from firstdue.functions.flags import indicator, is_raised
from firstdue.functions.sightings import (
    pack_observation,
    unpack_observation_date,
    unpack_observation_dpd,
)
from firstdue.models.classifier import Classifier
from firstdue.operators.skew import HotKeys, skew_aware_join
from firstdue.sources.scratch import materialize

FPD_MODEL = Classifier(
    categories=("product", "segment"),
    numbers=("size", "wait", "is_large", "waits_long"),
)
NEVER_PAY_MODEL = Classifier(
    categories=("product", "course"), numbers=("size", "arrears")
)

# Thresholds on loan amount and days to first payment that split each product into segments.
LARGE_AMOUNT = 2500
LONG_WAIT_DAYS = 40

# Cap on days to first payment and days past due. Larger values are usually data errors.
MAX_PLAUSIBLE_DAYS = 70


def fpd_examples(fpd: DataFrame) -> DataFrame:
    """Build the FPD label and origination-time features for each holding with non-null keys."""
    days_to_first_due = days_since("first_due", "opened_date")
    is_large = F.col("amount") > LARGE_AMOUNT
    is_long_wait = days_to_first_due > LONG_WAIT_DAYS
    return fpd.filter(all_not_null(*HOLDING_KEYS)).select(
        *HOLDING_KEYS,
        "first_due",
        indicator(is_raised("fpd")).alias("label"),
        "product",
        F.format_string(
            "%s, large %s, long %s", "product", is_large, is_long_wait
        ).alias("segment"),
        _size().alias("size"),
        (_to_clamped_months(days_to_first_due) - 1).alias("wait"),
        indicator(is_large).alias("is_large"),
        indicator(is_long_wait).alias("waits_long"),
    )


def never_pay_examples(
    mart: DataFrame, history: DataFrame, config: ScreeningConfig, hot: HotKeys
) -> DataFrame:
    """Build the never pay label and features for each first payment defaulter.

    Features use history up to the end of the FPD window. `early_dpd` is the maximum days past due
    (DPD) on the last observation date in that range. `course` compares it with the loan's age on
    that date, as the never pay rule does later.
    """
    defaulters = mart.filter(is_raised("fpd") & all_not_null("never_pay")).select(
        *HOLDING_KEYS, "first_due", "never_pay", "product", "amount"
    )
    defaulters = materialize(defaulters)
    early_observations = (
        skew_aware_join(
            history.filter(all_not_null("obs_dpd")), defaulters, HOLDING_KEYS, hot=hot
        )
        .filter(days_since("obs_date", "first_due") <= config.fpd_window_days)
        .groupBy(*HOLDING_KEYS)
        .agg(F.max(pack_observation("obs_date", "obs_dpd")).alias("last_seen"))
    )
    age_days = days_since(unpack_observation_date("last_seen"), "first_due")
    dpd_gap = age_days.cast("bigint") - F.col("early_dpd")
    delinquency_pattern = (
        F.when(F.col("early_dpd") <= 0, "clear")
        .when(dpd_gap <= 0, "late since due")
        .when(dpd_gap <= config.tolerance_days, "late soon after due")
        .otherwise("late after paying")
    )
    return (
        defaulters.join(early_observations, HOLDING_KEYS, "left")
        .withColumn(
            "early_dpd", F.coalesce(unpack_observation_dpd("last_seen"), F.lit(0))
        )
        .select(
            *HOLDING_KEYS,
            "first_due",
            indicator(is_raised("never_pay")).alias("label"),
            "early_dpd",
            "product",
            delinquency_pattern.alias("course"),
            _size().alias("size"),
            _to_clamped_months(F.col("early_dpd")).alias("arrears"),
        )
    )


def score_newer_loans(
    model: Classifier, examples: DataFrame, cutoff: date, folder: str
) -> DataFrame:
    """Train on loans first due before `cutoff`, save the model, and score those due from then on."""
    examples = materialize(examples)
    model_path = model.fit(examples.filter(F.col("first_due") < cutoff), folder)
    return model.score(examples.filter(F.col("first_due") >= cutoff), model_path)


def _size() -> Column:
    """Return log10 of the loan amount relative to `LARGE_AMOUNT`, clamped to [-2, 2]."""
    return clamp(F.log10(F.col("amount") / LARGE_AMOUNT), -2, 2)


def _to_clamped_months(days: Column) -> Column:
    return clamp(days, 0, MAX_PLAUSIBLE_DAYS) / 30
