"""Queries that run each streaming job from empty state, replaying stored inputs load by load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from firstdue.plans.options import DEFAULTS, Options
from firstdue.streaming.conflicts import CardConflicts
from firstdue.streaming.ingest import HistoryIngest
from firstdue.streaming.monitors import ArrearsCases, LateWindows
from firstdue.streaming.signals import DefaultAlerts, NeverPayWatch


def stream_history_ingest(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Ingest the history stream into a cleaned, deduplicated table of observations."""
    return HistoryIngest(options.screening(spark, data_dir)).replay()


def stream_default_alerts(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Raise first and second payment default alerts without waiting for the month-end close."""
    return DefaultAlerts(options.screening(spark, data_dir)).replay()


def stream_never_pay_watch(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Incrementally update each holding's latest days past due and never-pay flag."""
    return NeverPayWatch(options.screening(spark, data_dir)).replay()


def stream_late_windows(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Monitor each product's share of past-due observations over sliding four-week windows."""
    return LateWindows(options.screening(spark, data_dir)).replay()


def stream_arrears_cases(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Sessionize each customer's past-due observations, across all loans, into arrears cases."""
    return ArrearsCases(options.screening(spark, data_dir)).replay()


def stream_card_conflicts(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Report past-due status mismatches between incoming card snapshots and history."""
    return CardConflicts(options.screening(spark, data_dir)).replay()
