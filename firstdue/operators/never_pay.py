"""Never pay: loans whose days past due track the days elapsed since the first due date.

The rule is defined on the cross product of a holding's snapshots and last observations, which
`latest_state` builds explicitly. Its outcome depends only on each side's minimum and maximum
values, so the result is computed from one summary row per side without building the cross product.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firstdue.config import ScreeningConfig
from firstdue.functions.columns import HOLDING_KEYS
from firstdue.functions.dates import days_since, report_period
from firstdue.functions.flags import flag, indicator, never_paid, risk_class
from firstdue.operators.skew import HotKeys, skew_aware_join, replicate_rows

LATEST_STATE_COLUMNS = [
    "snapshot_date",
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
    "last_obs_date",
    "latest_dpd",
    "loan_status",
]

# Sort order for selecting a holding's latest snapshot; the remaining columns break ties.
_SNAPSHOT_ORDER = [
    "snapshot_date",
    "product",
    "amount",
    "balance",
    "dpd",
    "opened_date",
    "source_first_due",
    "first_due",
    "second_due",
]


def latest_state(
    portfolio: DataFrame, last_day_rows: DataFrame, hot: HotKeys
) -> DataFrame:
    """Join every snapshot to each of its holding's last observations, keeping duplicates."""
    states = skew_aware_join(portfolio, last_day_rows, HOLDING_KEYS, hot=hot)
    return replicate_rows(states, "copies", spread=bool(hot)).select(
        LATEST_STATE_COLUMNS
    )


def loan_standing(
    portfolio: DataFrame, summary: DataFrame, config: ScreeningConfig
) -> DataFrame:
    """Return the latest snapshot, last observation and `paid_in_window` per holding with history."""
    snapshots = portfolio.groupBy(*HOLDING_KEYS).agg(
        F.max(F.struct(*_SNAPSHOT_ORDER)).alias("snapshot"),
        F.min("first_due").alias("earliest_due"),
        F.max("first_due").alias("latest_due"),
        F.every(F.col("first_due").isNotNull()).alias("always_due"),
    )
    has_paid = (
        _any_current_after_first_due()
        if config.payment_evidence == "any"
        else _all_observations_current()
    )
    return (
        snapshots.join(summary, HOLDING_KEYS)
        .select("*", "snapshot.*")
        .select(*LATEST_STATE_COLUMNS, indicator(has_paid).alias("paid_in_window"))
    )


def payment_evidence(result: DataFrame) -> DataFrame:
    """Return whether each holding in a `never_pay_result` has been paying since first due."""
    return result.select(*HOLDING_KEYS, "paid_in_window")


def never_pay_flag(
    portfolio: DataFrame,
    last_day_rows: DataFrame,
    evidence: DataFrame,
    config: ScreeningConfig,
    hot: HotKeys,
) -> DataFrame:
    """Apply the never pay rule to every distinct `latest_state` row.

    Both sides are deduplicated before the join to avoid fan-out from duplicates.
    """
    observations = skew_aware_join(last_day_rows, evidence, HOLDING_KEYS, hot=hot)
    states = skew_aware_join(portfolio.distinct(), observations, HOLDING_KEYS, hot=hot)
    return _with_never_pay_flag(
        states.select(*LATEST_STATE_COLUMNS, "paid_in_window"), config
    )


def never_pay_result(standing: DataFrame, config: ScreeningConfig) -> DataFrame:
    """Return each holding's never pay flag and risk class, reported under its first due month."""
    return (
        _with_never_pay_flag(standing, config)
        .select(
            F.lit(1).alias("row_rank"),
            "*",
            risk_class("never_pay", "dpd", "latest_dpd").alias("risk_class"),
        )
        .withColumns(report_period("first_due"))
    )


def _with_never_pay_flag(states: DataFrame, config: ScreeningConfig) -> DataFrame:
    age_days = days_since("last_obs_date", "first_due")
    is_never_pay = never_paid(
        "paid_in_window", age_days, "latest_dpd", config.tolerance_days
    )
    return states.withColumns(
        {"days_since_first_due": age_days, "never_pay": flag(is_never_pay)}
    )


def _all_observations_current() -> Column:
    """Return whether every window is non-empty and contains only current (0 DPD) observations.

    A window runs from a first due date to a last observation date. It ends on an observation, so
    the narrowest is empty only if it ends before it starts. The widest contains all the others.
    """
    all_windows_observed = F.col("always_due") & (
        F.col("latest_due") <= F.col("earliest_last_date")
    )
    last_non_current = F.col("last_unclear_date")
    return all_windows_observed & (
        last_non_current.isNull() | (last_non_current < F.col("earliest_due"))
    )


def _any_current_after_first_due() -> Column:
    """Return whether the loan was current (0 DPD) on any day after the first due date.

    The due date itself is excluded because every loan is current on that day.
    """
    return F.col("last_clear_date") > F.col("earliest_due")
