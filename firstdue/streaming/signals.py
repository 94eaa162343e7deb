"""Streaming FPD, SPD and never-pay signals, updated on arrival rather than at month-end close."""

from __future__ import annotations

from abc import abstractmethod
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firstdue.functions.columns import HOLDING_KEYS, all_not_null
from firstdue.functions.dates import days_since
from firstdue.functions.flags import flag, indicator, never_paid
from firstdue.functions.sightings import (
    pack_observation,
    unpack_observation_date,
    unpack_observation_dpd,
)
from firstdue.operators.history import OBSERVATION_KEYS, conform_history, late_days
from firstdue.operators.rows import max_row_per_key
from firstdue.plans.publishing import PublishedScreening
from firstdue.session import run_concurrently
from firstdue.sources import files
from firstdue.sources.partitioned import month_key, read_or_empty
from firstdue.sources.scratch import ScratchFolder, scratch_scope
from firstdue.sources.upserts import UpsertTable
from firstdue.streaming.job import LARGE_STATE_CONF, StreamJob


class PortfolioJob(StreamJob):
    """Base class for jobs that need each holding's earliest first and second payment due dates.

    Due dates are persisted with the job. Dates for new holdings are appended whenever the inputs
    change or the run date advances with the calendar. Existing dates are never updated, even if the
    portfolio restates them, because earlier results depend on them. Rows that arrive before their
    holding's due dates are buffered in `waiting` and evaluated once the dates are available.
    """

    DUE_DATES = "loan_id bigint, customer_id bigint, signal string, due_date date"
    WAITING: str

    def __init__(self, run: PublishedScreening) -> None:
        super().__init__(run)
        self._started = date.today()

    def prepare(self) -> None:
        config = replace(
            self.config, as_of=self.config.as_of + (date.today() - self._started)
        )
        inputs = self.run.inputs.reopened()
        run = PublishedScreening(inputs, config, self.run.warehouse, resume=True)
        marker_path = files.join(self.folder.root, "_portfolio.json")
        if files.read_json(self.spark, marker_path).get("run_id") == run.run_id:
            return
        with scratch_scope():
            new_due_dates = (
                run.portfolio_build.groupBy(*HOLDING_KEYS)
                .agg(F.min("first_due").alias("fpd"), F.min("second_due").alias("spd"))
                .unpivot(HOLDING_KEYS, None, "signal", "due_date")
                .filter(all_not_null(*HOLDING_KEYS, "due_date"))
                .join(self.due_dates(), [*HOLDING_KEYS, "signal"], "left_anti")
            )
            new_due_dates.write.parquet(self.folder.path("due_dates"), mode="append")
        if files.exists(self.spark, self.folder.path("waiting")):
            self.catch_up(
                read_or_empty(self.spark, self.WAITING, self.folder.path("waiting"))
            )
        files.write_json(self.spark, marker_path, {"run_id": run.run_id})

    def due_dates(self) -> DataFrame:
        """Return the persisted due dates, one row per holding and signal."""
        return read_or_empty(self.spark, self.DUE_DATES, self.folder.path("due_dates"))

    def keep_waiting(self, df: DataFrame, *signals: str) -> None:
        """Buffer rows whose holding is missing a due date for at least one of `signals`."""
        date_counts = (
            self.due_dates()
            .filter(F.col("signal").isin(*signals))
            .groupBy(*HOLDING_KEYS)
            .count()
        )
        pending_df = df.join(
            date_counts.filter(F.col("count") == len(signals)),
            HOLDING_KEYS,
            "left_anti",
        )
        pending_df.write.parquet(self.folder.path("waiting"), mode="append")

    @abstractmethod
    def catch_up(self, pending_df: DataFrame) -> None:
        """Evaluate the buffered rows, which may include duplicates and already processed rows."""


class DefaultAlerts(PortfolioJob):
    """Raise an alert when a holding is observed past due in its first or second payment window.

    Alerts store only minimum values, so merging a batch is idempotent and late-arriving rows can
    still update an existing alert.
    """

    name = "default_alerts"
    WAITING = "loan_id bigint, customer_id bigint, obs_date date, obs_dpd int"

    def __init__(self, run: PublishedScreening) -> None:
        super().__init__(run)
        self.alerts = UpsertTable(
            self.spark,
            self.folder.path("alerts"),
            f"{self.DUE_DATES}, first_late_date date, min_dpd int",
            keys=[*HOLDING_KEYS, "signal"],
            partition=month_key("due_date"),
            combine=self._combine,
        )

    def transform(self, history: DataFrame) -> DataFrame:
        is_past_due = (F.col("obs_dpd") > 0) & all_not_null(*OBSERVATION_KEYS)
        return (
            conform_history(history, self.config)
            .filter(is_past_due)
            .select(*OBSERVATION_KEYS, "obs_dpd")
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        past_due_df = late_days(batch_df)
        run_concurrently(
            self.spark,
            lambda: self.alerts.upsert(self._alerts_of(past_due_df)),
            lambda: self.keep_waiting(past_due_df, "fpd", "spd"),
        )

    def catch_up(self, pending_df: DataFrame) -> None:
        self.alerts.upsert(self._alerts_of(late_days(pending_df)))

    def result(self) -> DataFrame:
        return self.alerts.read()

    def _alerts_of(self, past_due_df: DataFrame) -> DataFrame:
        window_days = F.when(
            F.col("signal") == "fpd", self.config.fpd_window_days
        ).otherwise(self.config.spd_window_days)
        return self._combine(
            past_due_df.join(self.due_dates(), HOLDING_KEYS)
            .filter(days_since("obs_date", "due_date").between(0, window_days))
            .withColumnsRenamed({"obs_date": "first_late_date", "obs_dpd": "min_dpd"})
        )

    @staticmethod
    def _combine(alerts: DataFrame) -> DataFrame:
        return alerts.groupBy(*HOLDING_KEYS, "signal", "due_date").agg(
            F.min("first_late_date").alias("first_late_date"),
            F.min("min_dpd").alias("min_dpd"),
        )


class NeverPayWatch(PortfolioJob):
    """Track each holding's latest DPD and never-pay flag, and publish each batch's changes.

    The streaming state is a holding's latest observation and its last date with non-zero days past
    due (DPD). Neither depends on the due date, so rows are aggregated before the portfolio join. If
    a holding's due date arrives after its observations, the holding is backfilled into the result
    at that point, without being recorded in any batch's changes.
    """

    name = "never_pay_watch"
    output_mode = "update"
    spark_settings = LARGE_STATE_CONF

    SCHEMA = (
        "loan_id bigint, customer_id bigint, first_due date, last_obs_date date, latest_dpd int, "
        "paid_in_window int, never_pay string, batch bigint"
    )
    WAITING = "loan_id bigint, customer_id bigint, latest bigint, last_unclear_date date, batch bigint"

    def __init__(self, run: PublishedScreening) -> None:
        super().__init__(run)
        self.current = UpsertTable(
            self.spark,
            self.folder.path("current"),
            self.SCHEMA,
            keys=HOLDING_KEYS,
            partition=month_key("first_due"),
            combine=self._newest,
        )

    def transform(self, history: DataFrame) -> DataFrame:
        return (
            conform_history(history, self.config)
            .filter(all_not_null(*OBSERVATION_KEYS, "obs_dpd"))
            .groupBy(*HOLDING_KEYS)
            .agg(
                F.max(pack_observation("obs_date", "obs_dpd")).alias("latest"),
                F.max(F.when(F.col("obs_dpd") != 0, F.col("obs_date"))).alias(
                    "last_unclear_date"
                ),
            )
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Materialize first: state commits only once the batch is fully read, which a join may skip.
        with ScratchFolder(self.spark) as scratch:
            state_df = scratch.store(batch_df).withColumn(
                "batch", F.lit(batch_id).cast("bigint")
            )
            self._verdicts(state_df).write.parquet(
                self._changes_path(batch_id), mode="overwrite"
            )
            self.keep_waiting(state_df, "fpd")
        self.current.upsert(self.changes(batch_id))

    def catch_up(self, pending_df: DataFrame) -> None:
        self.current.upsert(self._verdicts(pending_df))

    def changes(self, batch_id: int) -> DataFrame:
        """Return the holdings updated by a batch, with their values as of the end of that batch."""
        return read_or_empty(self.spark, self.SCHEMA, self._changes_path(batch_id))

    def result(self) -> DataFrame:
        return self.current.read().drop("batch")

    def _verdicts(self, state_df: DataFrame) -> DataFrame:
        last_obs_date = unpack_observation_date("latest")
        latest_dpd = unpack_observation_dpd("latest")
        last_nonzero_date = F.col("last_unclear_date")
        paid = indicator(
            last_nonzero_date.isNull() | (last_nonzero_date < F.col("first_due"))
        )
        age_days = days_since(last_obs_date, "first_due")
        return (
            self.due_dates()
            .filter(F.col("signal") == "fpd")
            .withColumnRenamed("due_date", "first_due")
            .join(state_df, HOLDING_KEYS)
            .filter(age_days >= 0)
            .select(
                *HOLDING_KEYS,
                "first_due",
                last_obs_date.alias("last_obs_date"),
                latest_dpd.alias("latest_dpd"),
                paid.alias("paid_in_window"),
                flag(
                    never_paid(paid, age_days, latest_dpd, self.config.tolerance_days)
                ).alias("never_pay"),
                "batch",
            )
        )

    def _changes_path(self, batch_id: int) -> str:
        return files.join(self.folder.path("changes"), f"batch_{batch_id}")

    @staticmethod
    def _newest(df: DataFrame) -> DataFrame:
        value_columns = df.drop(*HOLDING_KEYS, "batch").columns
        return max_row_per_key(df, HOLDING_KEYS, ["batch", *value_columns]).select(
            df.columns
        )
