"""Measure the impact of late-arriving history on previously reported flags."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firstdue.config import ScreeningConfig
from firstdue.functions.columns import HOLDING_KEYS, all_not_null
from firstdue.functions.dates import days_since, month_start
from firstdue.functions.flags import NO, SIGNALS, is_raised
from firstdue.functions.measures import sum_or_zero
from firstdue.operators import history
from firstdue.operators.prefilter import mark_bloom_filter_matches
from firstdue.operators.rows import union_all, union_with_label
from firstdue.operators.skew import HotKeys, sample_keys, skew_aware_join
from firstdue.plans.screening import Screening, stage

# Bit flags for a replica's `role`: which runs it represents, which due dates can fall in the run
# month, and whether the loan has late-arriving history that the first run misses.
_FIRST_RUN = 1
_LATER_RUN = 2
_FIRST_DUE = 4
_SECOND_DUE = 8
_LATE_ROWS = 16
_REPORT_DATE_BY_SIGNAL = {
    "fpd": _FIRST_DUE,
    "spd": _SECOND_DUE,
    "never_pay": _FIRST_DUE,
}


def mart_staleness(
    mart: DataFrame,
    observations: DataFrame,
    published_on: date,
    config: ScreeningConfig,
) -> DataFrame:
    """Report late-arriving history and missed defaults for each row of a published mart."""
    late_arrivals = (
        observations.filter(
            all_not_null(*history.OBSERVATION_KEYS)
            & ~history.is_known_as_of(published_on)
        )
        .groupBy(*history.OBSERVATION_KEYS)
        .agg(F.count("*").alias("row_count"), F.max("obs_dpd").alias("obs_dpd"))
    )

    def has_missed_default(signal: str, due_col: str, window_days: int) -> Column:
        is_past_due = (F.col("obs_dpd") > 0) & days_since("obs_date", due_col).between(
            0, window_days
        )
        return (F.count_if(is_past_due & (F.col(signal) == NO)) > 0).alias(
            f"{signal}_missed"
        )

    return (
        mart.join(late_arrivals, HOLDING_KEYS, "left")
        .groupBy(*HOLDING_KEYS, *SIGNALS, "risk_class", "latest_dpd")
        .agg(
            sum_or_zero("row_count").alias("unseen_rows"),
            F.max("obs_date").alias("newest_obs_date"),
            has_missed_default("fpd", "first_due", config.fpd_window_days),
            has_missed_default("spd", "second_due", config.spd_window_days),
        )
    )


def flag_maturity(run: Screening) -> DataFrame:
    """Compare flags from the first run with a full-history rerun, per month and signal."""
    reruns = MonthlyReruns(run)
    results = dict(
        zip(SIGNALS, reruns.stages("fpd_result", "spd_result", "never_pay_result"))
    )
    in_run_month = F.make_date("report_year", "report_month", F.lit(1)) == month_start(
        _run_date()
    )
    flags = {
        signal: df.filter(
            in_run_month & _has_any_bits("loan_id.role", _REPORT_DATE_BY_SIGNAL[signal])
        ).select("loan_id.*", "customer_id", is_raised(signal).alias("flagged"))
        for signal, df in results.items()
    }
    first_flagged = F.col("first")
    later_flagged = F.col("later")
    flagged = F.col("flagged")
    changes = (
        union_with_label(flags, "signal")
        .groupBy("run_date", "signal", *HOLDING_KEYS)
        .agg(
            F.bool_or(flagged & _has_any_bits("role", _FIRST_RUN)).alias("first"),
            F.bool_or(flagged & _has_any_bits("role", _LATER_RUN)).alias("later"),
        )
        .groupBy("run_date", "signal")
        .agg(
            F.count("*").alias("loans"),
            F.count_if(first_flagged).alias("first_flagged"),
            F.count_if(later_flagged).alias("later_flagged"),
            F.count_if(later_flagged & ~first_flagged).alias("raised"),
            F.count_if(first_flagged & ~later_flagged).alias("cleared"),
        )
    )
    run_signals = reruns.run_dates.select(
        "run_date", F.explode(F.lit(list(SIGNALS))).alias("signal")
    )
    return run_signals.join(changes, run_signals.columns, "left").fillna(0)


class MonthlyReruns(Screening):
    """Compute every month's first run and later rerun in a single pass of the standard stages.

    Each loan is replicated for the few runs whose month it can be reported under, with only the
    rows visible to each run. Its `loan_id` becomes a struct of the original ID, the `run_date`
    and the replica's `role`, which keeps replicas separate in joins and aggregations. When both
    runs of a month see the same rows for a loan, they share one replica.
    """

    def __init__(self, base_run: Screening) -> None:
        super().__init__(base_run.inputs, base_run.config)
        self.whole = base_run.share("portfolio_union")
        self.share(
            "loan_runs",
            "portfolio_union",
            "seen_history",
            "portfolio_build",
            "late_days",
        )

    @stage
    def run_dates(self) -> DataFrame:
        """Return the last close date per `month`. At one row per month, it is safe to broadcast."""
        by_month = self.whole.close_calendar.groupBy(
            month_start("close_date").alias("month")
        )
        return by_month.agg(F.max("close_date").alias("run_date"))

    @stage
    def raw_history(self) -> DataFrame:
        """Return the history visible to any run, before replication.

        Only cards need the columns used to infer a due date.
        """
        cards = self.whole.portfolio_union.filter(
            F.col("product") == self.config.card_product
        )
        is_visible = all_not_null("loan_id") & (F.col("obs_date") <= self.config.as_of)
        df = mark_bloom_filter_matches(
            self.whole.raw_history.filter(is_visible), cards, ["loan_id"]
        )
        inference_cols = ("next_due", "customer_id_new")
        card_only_cols = {
            name: F.when(F.col("may_match"), F.col(name)) for name in inference_cols
        }
        return df.withColumns(card_only_cols).drop("may_match")

    @stage
    def loan_runs(self) -> DataFrame:
        """Return a `role` for each loan and run whose month may contain one of its due dates."""
        role_by_due_col = {"source_first_due": _FIRST_DUE, "second_due": _SECOND_DUE}
        due_months = [
            F.struct(month_start(due_col).alias("month"), F.lit(role).alias("role"))
            for due_col, role in role_by_due_col.items()
        ]
        reported = self.whole.portfolio_union.select(
            _screening_key(), F.inline(F.array(*due_months))
        )
        inferred = self._inferred_months().withColumn("role", F.lit(_FIRST_DUE))
        incomplete = self._incomplete_months().withColumn("role", F.lit(_LATE_ROWS))
        return (
            union_all([reported, inferred, incomplete])
            .join(F.broadcast(self.run_dates), "month")
            .groupBy("loan.loan_id", "loan.holder", "run_date")
            .agg(F.bit_or("role").alias("role"))
            .filter(_has_any_bits("role", _FIRST_DUE | _SECOND_DUE))
        )

    @stage
    def portfolio_union(self) -> DataFrame:
        """Replicate the portfolio snapshots for each run."""
        snapshots = self.whole.portfolio_union
        runs = self.loan_runs
        has_loan_id = all_not_null("loan_id")
        holder_runs = runs.filter(~has_loan_id).select(
            F.struct("loan_id", "holder").alias("loan"), "run_date", "role"
        )
        join_inputs = [
            (snapshots.filter(has_loan_id), runs.drop("holder"), "loan_id"),
            (
                snapshots.filter(~has_loan_id).select("*", _screening_key()),
                holder_runs,
                "loan",
            ),
        ]
        return union_all(
            _replicate_per_run(
                df, runs_df, key, "snapshot_date", _find_hot_keys(df, key)
            ).select(snapshots.columns)
            for df, runs_df, key in join_inputs
        )

    @stage
    def seen_history(self) -> DataFrame:
        """Return the history visible to each run.

        A first run sees only rows loaded by the day after its run date. Rows are cleaned before
        they are shuffled and replicated. Loan status is dropped because no flag depends on it.
        """
        is_late_arriving = _first_visible_run_date() > F.col("obs_date")
        extra_cols = {
            "customer_id_new": history.new_customer_id(self.config),
            "unseen_until": F.when(is_late_arriving, _first_visible_run_date()),
        }
        df = history.conform_history(
            self.raw_history.withColumns(extra_cols), self.config, *extra_cols
        )
        df = df.drop("loan_status", "loaded_at")
        hot_keys = _find_hot_keys(self.whole.raw_history, "loan_id")
        replicas = _replicate_per_run(
            df, self.loan_runs.drop("holder"), "loan_id", "obs_date", hot_keys
        )
        arrived_in_time = F.coalesce("unseen_until", "obs_date") <= _run_date()
        return replicas.filter(
            _has_any_bits("loan_id.role", _LATER_RUN) | arrived_in_time
        ).drop("unseen_until")

    @stage
    def conform_history(self) -> DataFrame:
        """Return the conformed history for each run, with a null `loan_status`."""
        return self.seen_history.withColumn("loan_status", F.lit(None).cast("string"))

    @stage
    def infer_first_due(self) -> DataFrame:
        """Infer first due dates from the history in each run's lookback window."""
        in_lookback = (
            F.year("obs_date") >= F.year(_run_date()) - self.config.lookback_years
        )
        earliest_run_config = replace(self.config, as_of=self.config.first_close)
        # The new customer IDs are already cleaned. A null product passes them through unchanged.
        df = self.seen_history.filter(in_lookback).withColumn(
            "product", F.lit(None).cast("string")
        )
        return history.infer_first_due(df, earliest_run_config)

    @stage
    def history_marks(self) -> DataFrame:
        """Return each holding's latest observations in runs that can report it as never-pay."""
        is_reportable = _has_any_bits(
            "loan_id.role", _REPORT_DATE_BY_SIGNAL["never_pay"]
        )
        return history.history_marks(
            self.conform_history.filter(is_reportable), self.config
        )

    @stage
    def hot_keys(self) -> list[HotKeys]:
        """Find hot loan and holding keys in the replicated data."""
        tables = self.stages("portfolio_union", "conform_history")
        sample = union_all(sample_keys(df.select(HOLDING_KEYS)) for df in tables)
        return HotKeys.find_each(sample, [["loan_id"], HOLDING_KEYS])

    def _incomplete_months(self) -> DataFrame:
        """Return the months in which a loan has rows visible to the later run but not the first."""
        range_start = month_start(
            F.greatest("obs_date", F.lit(self.config.first_close))
        )
        range_end = F.least(_first_visible_run_date(), F.lit(self.config.as_of))
        return (
            self.whole.raw_history.filter(all_not_null("loan_id"))
            .filter(
                (_first_visible_run_date() > F.col("obs_date"))
                & (range_start <= range_end)
            )
            .withColumn(
                "month",
                F.explode(
                    F.sequence(range_start, range_end, F.expr("INTERVAL '1' MONTH"))
                ),
            )
            .join(F.broadcast(self.run_dates), "month")
            .filter(
                (F.col("obs_date") <= F.col("run_date"))
                & (F.col("run_date") < _first_visible_run_date())
            )
            .select(_screening_key(), "month")
        )

    def _inferred_months(self) -> DataFrame:
        """Return the months whose runs may infer a loan's first due date within that same month.

        The range starts when a run can see a due date in or before its month, and ends once even a
        first run sees one in an earlier month. Each run year has its own lookback window, so it is
        evaluated separately.
        """
        due_month = month_start("next_due")
        obs_year = F.year("obs_date")
        run_years = F.explode(
            F.sequence(obs_year, obs_year + self.config.lookback_years)
        )
        year_start = F.make_date("run_year", F.lit(1), F.lit(1))
        range_start = F.greatest("opens", year_start)
        range_end = F.least("shuts", F.add_months(year_start, 11))
        return (
            self.raw_history.filter(due_month <= self.config.as_of)
            .withColumn("customer_id", history.new_customer_id(self.config))
            .withColumn("run_year", run_years)
            .groupBy(*HOLDING_KEYS, "run_year")
            .agg(
                F.min(month_start(F.greatest(due_month, "obs_date"))).alias("opens"),
                F.min(
                    F.greatest(due_month, F.date_sub(_first_visible_run_date(), 1))
                ).alias("shuts"),
            )
            .filter(range_start <= range_end)
            .select(
                _screening_key(),
                F.explode(
                    F.sequence(range_start, range_end, F.expr("INTERVAL '1' MONTH"))
                ),
            )
            .toDF("loan", "month")
        )


def _replicate_per_run(
    df: DataFrame, runs: DataFrame, join_key: str, date_col: str, hot_keys: HotKeys
) -> DataFrame:
    """Emit each row once per replica of its loan with a run date on or after `date_col`."""
    separate_runs = F.lit([_FIRST_RUN, _LATER_RUN])
    combined_runs = F.lit([_FIRST_RUN | _LATER_RUN])
    role = F.col("role").bitwiseOR(F.col("runs")).alias("role")
    return (
        skew_aware_join(df, runs, [join_key], hot=hot_keys)
        .filter(F.col(date_col) <= F.col("run_date"))
        .withColumn(
            "runs",
            F.explode(
                F.when(_has_any_bits("role", _LATE_ROWS), separate_runs).otherwise(
                    combined_runs
                )
            ),
        )
        .withColumn("loan_id", F.struct("loan_id", "run_date", role))
        .select(df.columns)
    )


def _find_hot_keys(df: DataFrame, key: str) -> HotKeys:
    return HotKeys.find(sample_keys(df.select(key)), [key])


def _has_any_bits(role_col: str, mask: int) -> Column:
    """Check whether `role_col` has any of the bits in `mask` set."""
    return F.col(role_col).bitwiseAND(mask) != 0


def _screening_key() -> Column:
    """Build the screening key from the loan ID, falling back to the customer ID if it is null."""
    holder = F.when(F.col("loan_id").isNull(), F.col("customer_id").try_cast("bigint"))
    return F.struct("loan_id", holder.alias("holder")).alias("loan")


def _run_date() -> Column:
    return F.col("loan_id.run_date")


def _first_visible_run_date() -> Column:
    """Return the earliest run date on which a history row is visible to a first run."""
    return F.greatest("obs_date", F.date_sub(F.col("loaded_at").cast("date"), 1))
