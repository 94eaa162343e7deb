"""Sensitivity analysis of the rule parameters. Each sweep evaluates all values in a single run."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firstdue.config import ScreeningConfig
from firstdue.functions.columns import HOLDING_KEYS
from firstdue.functions.flags import flag, never_paid, risk_class
from firstdue.functions.measures import sum_or_zero
from firstdue.operators.first_payment import fpd_window_join, select_candidate_snapshots
from firstdue.operators.mart import is_spd_eligible
from firstdue.operators.second_payment import spd_window_join
from firstdue.operators.skew import HotKeys

WINDOW_DAYS = (0, 7, 15, 30, 45, 60)
TOLERANCE_DAYS = (0, 5, 10, 15, 20, 30)


def window_sweep(
    fpd_at_close: DataFrame,
    late_days: DataFrame,
    config: ScreeningConfig,
    hot_loans: HotKeys,
    lengths: Sequence[int] = WINDOW_DAYS,
) -> DataFrame:
    """Compute the mart's first and second payment default counts for each window length.

    The longest window is scanned once to find each holding's first past-due day. A shorter window
    contains a default if and only if it includes that day.
    """
    max_window_config = replace(
        config, fpd_window_days=max(lengths), spd_window_days=max(lengths)
    )

    def get_min_offset(window_df: DataFrame, output_col: str) -> DataFrame:
        return window_df.groupBy(*HOLDING_KEYS).agg(
            F.min("day_offset").alias(output_col)
        )

    def count_defaults(window_days: int) -> Column:
        is_fpd = F.coalesce(
            (F.col("fpd_dpd") > 0) | (F.col("fpd_offset") <= window_days), F.lit(False)
        )
        is_spd = is_spd_eligible(is_fpd, config) & (F.col("spd_offset") <= window_days)
        return F.struct(
            F.lit(window_days).alias("window_days"),
            F.count("*").alias("loans"),
            F.count_if(is_fpd).alias("fpd_loans"),
            F.count_if(is_spd).alias("spd_loans"),
            F.count_if(is_fpd & is_spd).alias("both_loans"),
        )

    fpd_offsets = get_min_offset(
        fpd_window_join(late_days, fpd_at_close, max_window_config, hot_loans),
        "fpd_offset",
    )
    spd_offsets = get_min_offset(
        spd_window_join(late_days, fpd_at_close, max_window_config), "spd_offset"
    )
    return (
        select_candidate_snapshots(fpd_at_close)
        .select(*HOLDING_KEYS, "leading.product", "leading.fpd_dpd")
        .join(fpd_offsets, HOLDING_KEYS, "left")
        .join(spd_offsets, HOLDING_KEYS, "left")
        .agg(F.array(*map(count_defaults, lengths)).alias("sweep"))
        .select(F.inline("sweep"))
    )


def tolerance_sweep(
    never_pay: DataFrame, tolerances: Sequence[int] = TOLERANCE_DAYS
) -> DataFrame:
    """Aggregate holding counts and balances per risk class for each never-pay tolerance."""
    is_never_pay = never_paid(
        "paid_in_window", "days_since_first_due", "latest_dpd", F.col("tolerance_days")
    )
    return (
        never_pay.withColumn("tolerance_days", F.explode(F.lit(list(tolerances))))
        .withColumn("risk_class", risk_class(flag(is_never_pay), "dpd", "latest_dpd"))
        .groupBy("tolerance_days", "risk_class")
        .agg(F.count("*").alias("loans"), sum_or_zero("balance").alias("total_balance"))
    )
