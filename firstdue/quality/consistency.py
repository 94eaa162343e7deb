"""Consistency checks across the feeds and the history, and within the history itself."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firstdue.functions.columns import HOLDING_KEYS, all_not_null
from firstdue.functions.dates import days_since
from firstdue.operators.history import daily_dpd
from firstdue.operators.portfolio import filter_to_close_dates
from firstdue.operators.rows import union_with_label
from firstdue.operators.sizing import repartition_by_size
from firstdue.operators.skew import HotKeys, skew_aware_join


def card_due_mismatch(cards: DataFrame, inferred_due_dates: DataFrame) -> DataFrame:
    """Return cards whose reported and inferred first due dates differ, or where either is null.

    A mismatch shifts the card's payment windows.
    """
    reported_due = F.col("source_first_due")
    inferred_due = F.col("first_due")
    mismatch_kind = (
        F.when(inferred_due.isNull(), "not_inferred")
        .when(reported_due.isNull(), "not_reported")
        .when(reported_due != inferred_due, "differs")
    )
    return (
        cards.filter(all_not_null(*HOLDING_KEYS))
        .select(*HOLDING_KEYS, reported_due)
        .distinct()
        .join(inferred_due_dates, HOLDING_KEYS, "left")
        .withColumns(
            {"kind": mismatch_kind, "gap_days": days_since(inferred_due, reported_due)}
        )
        .filter(all_not_null("kind"))
    )


def dpd_reconciliation(
    portfolio: DataFrame, history: DataFrame, close_dates: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Reconcile snapshot days past due with same-day history, per close date and product."""
    history_at_close = daily_dpd(
        filter_to_close_dates(history, close_dates, "obs_date")
    ).select(
        *HOLDING_KEYS,
        F.col("obs_date").alias("snapshot_date"),
        F.col("dpd").alias("observed"),
    )
    snapshot_dpd = F.col("dpd")
    history_dpd = F.col("observed")
    return (
        skew_aware_join(
            portfolio,
            history_at_close,
            [*HOLDING_KEYS, "snapshot_date"],
            "left",
            hot_keys,
        )
        .groupBy("snapshot_date", "product")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(snapshot_dpd.isNull() | history_dpd.isNull()).alias(
                "unchecked_rows"
            ),
            F.count_if(snapshot_dpd == history_dpd).alias("equal_rows"),
            F.count_if(snapshot_dpd != history_dpd).alias("different_rows"),
            F.count_if((snapshot_dpd > 0) != (history_dpd > 0)).alias("flipped_rows"),
        )
    )


def history_breaks(daily_history: DataFrame, max_gap_days: int = 31) -> DataFrame:
    """Return observations that follow a gap or whose DPD rose by more than the days elapsed."""
    holding_window = Window.partitionBy(*HOLDING_KEYS).orderBy("obs_date")
    gap = days_since("obs_date", "previous_date")
    dpd_delta = F.col("dpd").cast("bigint") - F.greatest("previous_dpd", F.lit(0))
    return (
        repartition_by_size(
            daily_history.select(*HOLDING_KEYS, "obs_date", "dpd"), HOLDING_KEYS
        )
        .select(
            "*",
            F.lag("obs_date").over(holding_window).alias("previous_date"),
            F.lag("dpd").over(holding_window).alias("previous_dpd"),
        )
        .withColumns(
            {"gap_days": gap, "is_gap": gap > max_gap_days, "is_jump": dpd_delta > gap}
        )
        .filter(F.col("is_gap") | F.col("is_jump"))
    )


def cross_feed_loans(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Return loans double-counted across multiple conformed feeds on the same close date.

    `excess_balance` is the sum of the per-feed balances minus the largest one.
    """
    return (
        union_with_label(feeds, "source")
        .filter(all_not_null("loan_id"))
        .groupBy("loan_id", "snapshot_date", "source")
        .agg(F.coalesce(F.max("balance"), F.lit(0)).alias("balance"))
        .groupBy("loan_id", "snapshot_date")
        .agg(
            F.count("*").alias("feeds"),
            (F.sum("balance") - F.max("balance"))
            .cast("decimal(28,2)")
            .alias("excess_balance"),
        )
        .filter(F.col("feeds") > 1)
    )
