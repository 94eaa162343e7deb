"""First payment default (FPD): past due at the first due month's close, or soon after first due."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firstdue.config import ScreeningConfig
from firstdue.functions.columns import HOLDING_KEYS
from firstdue.functions.dates import report_period, same_month
from firstdue.functions.flags import flag, indicator, is_raised
from firstdue.operators.history import OBSERVATION_KEYS
from firstdue.operators.skew import HotKeys, skew_aware_join, replicate_rows
from firstdue.operators.windows import window_join

FPD_COLUMNS = [
    "row_rank",
    "close_date",
    "customer_id",
    "loan_id",
    "product",
    "amount",
    "balance",
    "fpd_dpd",
    "opened_date",
    "first_due",
    "second_due",
    "fpd_in_window",
    "fpd",
    "report_year",
    "report_month",
]


def in_first_due_month() -> Column:
    """Return whether a portfolio snapshot falls in the same month as its first due date."""
    return same_month("snapshot_date", "first_due")


def fpd_at_close(portfolio: DataFrame) -> DataFrame:
    """Return the first due month's snapshots, flagged if past due. Duplicates are kept."""
    return (
        portfolio.filter(in_first_due_month())
        .withColumnRenamed("snapshot_date", "close_date")
        .withColumn("fpd", flag(F.col("dpd") > 0))
    )


def fpd_window_join(
    observations: DataFrame,
    at_close: DataFrame,
    config: ScreeningConfig,
    hot_loans: HotKeys,
) -> DataFrame:
    """Join observations to the FPD windows they fall in, matching any holder of the same loan."""
    windows = at_close.select("loan_id", "first_due")
    window_days = config.fpd_window_days
    return window_join(
        observations, windows, ["loan_id"], "first_due", window_days, hot_loans
    )


def fpd_evidence(
    late_days: DataFrame,
    at_close: DataFrame,
    config: ScreeningConfig,
    hot_loans: HotKeys,
) -> DataFrame:
    """Return one row per holding that was past due within an FPD window."""
    return (
        fpd_window_join(late_days, at_close, config, hot_loans)
        .groupBy(*HOLDING_KEYS)
        .agg(
            F.min("obs_date").alias("first_late_date"),
            F.min("obs_dpd").alias("min_dpd"),
            F.min("first_due").alias("first_due"),
            F.lit(1).alias("fpd_in_window"),
        )
    )


def fpd_confirm(at_close: DataFrame, evidence: DataFrame, hot: HotKeys) -> DataFrame:
    """Build an audit view of each snapshot's flag and DPD before and after applying evidence."""
    is_reclassified = ~is_raised("fpd") & _has_evidence()
    return skew_aware_join(
        at_close, evidence.select(*HOLDING_KEYS, "min_dpd"), HOLDING_KEYS, "left", hot
    ).select(
        *HOLDING_KEYS,
        "close_date",
        "first_due",
        "dpd",
        F.col("fpd").alias("fpd_at_close"),
        indicator(_has_evidence()).alias("fpd_in_window"),
        flag(is_raised("fpd") | is_reclassified).alias("fpd"),
        F.when(is_reclassified, F.col("min_dpd"))
        .otherwise(F.col("dpd"))
        .alias("fpd_dpd"),
    )


def select_candidate_snapshots(at_close: DataFrame) -> DataFrame:
    """Select the only two snapshots per holding that can represent it in `fpd_result`.

    `leading` is the top-ranked snapshot before evidence is applied. Evidence gives all unflagged
    snapshots the same DPD, so `leading_unflagged` is the top-ranked of those, ignoring their DPD.
    """
    unflagged_sort_key = F.when(
        ~is_raised("fpd"), _snapshot_sort_key(F.lit(None).cast("int"))
    )
    return at_close.groupBy(*HOLDING_KEYS).agg(
        F.max(_snapshot_sort_key(F.col("dpd"))).alias("leading"),
        F.max(unflagged_sort_key).alias("leading_unflagged"),
    )


def fpd_result(at_close: DataFrame, evidence: DataFrame) -> DataFrame:
    """Return one row per holding, from its earliest close date, with its final FPD flag.

    Evidence can set an unset flag and supply its DPD, but never clears a flag. Snapshots are
    aggregated before the join, so both sides have one row per holding and are co-partitioned.
    """
    reclassified_snapshot = F.col("leading_unflagged").withField(
        "fpd_dpd", F.col("min_dpd")
    )
    selected_snapshot = F.greatest(
        "leading", F.when(_has_evidence(), reclassified_snapshot)
    )
    return (
        select_candidate_snapshots(at_close)
        .join(evidence.select(*HOLDING_KEYS, "min_dpd"), HOLDING_KEYS, "left")
        .select(*HOLDING_KEYS, "min_dpd", selected_snapshot.alias("kept"))
        .select(*HOLDING_KEYS, "min_dpd", "kept.*")
        .withColumns(
            {
                "row_rank": F.lit(1),
                "fpd_in_window": indicator(_has_evidence()),
                "fpd": flag(F.col("fpd_dpd") > 0),
                **report_period("first_due"),
            }
        )
        .select(FPD_COLUMNS)
    )


def observation_sequence(
    history: DataFrame, at_close: DataFrame, config: ScreeningConfig, hot_loans: HotKeys
) -> DataFrame:
    """Build an audit view of every observation in an FPD window, numbered by date and DPD.

    Duplicate observations are collapsed to a count, assigned a range of sequence numbers and then
    replicated, so the window function never has to buffer the duplicates.
    """
    sequence_window = Window.partitionBy(*HOLDING_KEYS, "first_due").orderBy(
        "obs_date", F.desc_nulls_last("obs_dpd")
    )
    observation_counts = (
        fpd_window_join(history, at_close, config, hot_loans)
        .groupBy(*OBSERVATION_KEYS, "obs_dpd", "first_due", "day_offset")
        .agg(F.count("*").alias("copies"))
        .withColumn("earlier", F.sum("copies").over(sequence_window) - F.col("copies"))
    )
    seq = (F.col("earlier") + F.col("copy")).cast("int")
    return replicate_rows(observation_counts, "copies", spread=bool(hot_loans)).select(
        *HOLDING_KEYS,
        "first_due",
        seq.alias("seq"),
        "obs_date",
        "obs_dpd",
        "day_offset",
    )


def _has_evidence() -> Column:
    return F.col("min_dpd").isNotNull()


def _snapshot_sort_key(dpd: Column) -> Column:
    """Build a snapshot struct that sorts highest for the earliest close; other fields break ties."""
    return F.struct(
        (-F.unix_date("close_date")).alias("earliness"),
        "close_date",
        "product",
        "amount",
        "balance",
        dpd.alias("fpd_dpd"),
        "opened_date",
        "first_due",
        "second_due",
    )
