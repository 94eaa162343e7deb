"""Second payment default (SPD): past due on any observed day shortly after the second due date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firstdue.config import ScreeningConfig
from firstdue.functions.columns import HOLDING_KEYS
from firstdue.functions.dates import report_period
from firstdue.functions.flags import flag, indicator, is_raised
from firstdue.operators.skew import NO_KNOWN_HOT_KEYS, HotKeys, skew_aware_join
from firstdue.operators.windows import window_join


def spd_candidates(fpd_at_close: DataFrame) -> DataFrame:
    """Select all snapshots of the first due month as SPD candidates, regardless of FPD status."""
    return fpd_at_close.select(
        F.col("close_date").alias("snapshot_date"),
        "customer_id",
        "loan_id",
        "product",
        "amount",
        "balance",
        "dpd",
        "opened_date",
        "source_first_due",
        "first_due",
        "second_due",
    )


def exclude_fpd_holdings(
    candidates: DataFrame, fpd: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Drop candidates whose holding defaulted on the first payment."""
    defaulters = fpd.filter(is_raised("fpd")).select(HOLDING_KEYS)
    return skew_aware_join(
        candidates, defaulters, HOLDING_KEYS, "left_anti", hot_keys
    ).select(candidates.columns)


def spd_window_join(
    observations: DataFrame,
    candidates: DataFrame,
    config: ScreeningConfig,
    hot_keys: HotKeys = NO_KNOWN_HOT_KEYS,
) -> DataFrame:
    """Return the observations that fall within their holding's second payment windows."""
    windows = candidates.select(*HOLDING_KEYS, "second_due")
    return window_join(
        observations,
        windows,
        HOLDING_KEYS,
        "second_due",
        config.spd_window_days,
        hot_keys,
    )


def spd_audit_trail(
    late_days: DataFrame, candidates: DataFrame, config: ScreeningConfig
) -> DataFrame:
    """Return the first late date and days past due per holding late in a second payment window.

    `first_dpd` is the days past due on that date, and `min_dpd` is the minimum over the late days.
    """
    return (
        spd_window_join(late_days, candidates, config)
        .groupBy(*HOLDING_KEYS)
        .agg(
            F.min("obs_date").alias("spd_first_date"),
            F.min_by("obs_dpd", "obs_date").alias("first_dpd"),
            F.min("obs_dpd").alias("min_dpd"),
            F.min("second_due").alias("second_due"),
        )
    )


def spd_evidence(
    late_days: DataFrame, candidates: DataFrame, config: ScreeningConfig
) -> DataFrame:
    """Return the audit trail for publishing, with the days past due selected by `config.spd_dpd`."""
    dpd_col = "first_dpd" if config.spd_dpd == "first" else "min_dpd"
    return spd_audit_trail(late_days, candidates, config).select(
        *HOLDING_KEYS,
        F.lit(1).alias("spd_in_window"),
        "spd_first_date",
        F.col(dpd_col).alias("spd_dpd"),
        "second_due",
    )


def spd_result(
    candidates: DataFrame, evidence: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Add the SPD flag and audit trail to every candidate, reported under its second due month."""
    snapshots = candidates.drop("source_first_due")
    audit_trail = evidence.select(*HOLDING_KEYS, "spd_first_date", "spd_dpd")
    was_late = F.col("spd_first_date").isNotNull()
    return (
        skew_aware_join(snapshots, audit_trail, HOLDING_KEYS, "left", hot_keys)
        .select(
            *snapshots.columns,
            indicator(was_late).alias("spd_in_window"),
            flag(was_late).alias("spd"),
            "spd_first_date",
            "spd_dpd",
        )
        .withColumns(report_period("second_due"))
    )
