"""Data quality checks to run before a screening or to diagnose gaps in its results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from firstdue.operators.portfolio import FEEDS, normalize_feed
from firstdue.operators.rows import union_all
from firstdue.plans.maintenance import MART, replay_run_as_of
from firstdue.plans.options import DEFAULTS, Options
from firstdue.plans.screening import Screening
from firstdue.quality import consistency, coverage, profiles, timeliness, validation


def input_validation(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Quarantine raw rows that the screening would drop or misinterpret, and count them by rule."""
    run = options.screening(spark, data_dir)
    return validation.validate_inputs(run.inputs, run.config, run.warehouse)


def clean_id(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Return each distinct raw customer ID with its parsed numeric value."""
    run = options.screening(spark, data_dir)
    sources = {name: run.inputs.scan(name) for name in validation.SOURCES}
    return profiles.profile_customer_ids(sources, run.config)


def product_lookup(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Write the product aliases, and return the product family for each retail product name."""
    run = options.screening(spark, data_dir)
    run.publish("product_mapping")
    return profiles.profile_product_names(run.inputs.retail, run.config)


def history_labels(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Return the history's distinct raw product and status values with their normalized labels."""
    run = options.screening(spark, data_dir)
    return profiles.history_labels(run.raw_history, run.config)


def late_load_profile(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Profile the load latency of each month's history to determine when its flags are final."""
    return profiles.late_load_profile(options.screening(spark, data_dir).raw_history)


def flag_maturity(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Count the flags that change after each month's first run due to late-arriving history."""
    return timeliness.flag_maturity(options.screening(spark, data_dir))


def mart_staleness(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Return defaults missing from the earlier run's published mart, using history loaded since."""
    run = options.screening(spark, data_dir)
    mart = replay_run_as_of(run, options.earlier_run).published(MART)
    return timeliness.mart_staleness(
        mart, run.conform_history, options.earlier_run, run.config
    )


def mart_exclusions(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Return holdings excluded from screening, each with the reason."""
    run = options.screening(spark, data_dir)
    snapshots = union_all(
        normalize_feed(run.inputs.scan(feed), feed, run.config) for feed in FEEDS
    )
    return coverage.mart_exclusions(
        snapshots, run.portfolio_build, run.close_calendar, run.config
    )


def unclassified_loans(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Return mart holdings that have no risk class, each with the reason."""
    run = options.screening(spark, data_dir).share("portfolio_build")
    return coverage.unclassified_loans(*run.stages("fpd_result", "never_pay_result"))


def close_completeness(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Check whether each feed contains all expected loans on each close date."""
    run = options.screening(spark, data_dir)
    return coverage.close_completeness(_get_conformed_feeds(run), run.close_calendar)


def cross_feed_loans(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Return loans present in multiple feeds on a close date, with the double-counted balance."""
    return consistency.cross_feed_loans(
        _get_conformed_feeds(options.screening(spark, data_dir))
    )


def card_due_mismatch(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Return cards whose reported first due date does not match the one inferred from history."""
    run = options.screening(spark, data_dir)
    return consistency.card_due_mismatch(run.conform_cards, run.infer_first_due)


def dpd_reconciliation(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Reconcile days past due (DPD) between the snapshots and the history on each close date."""
    run = options.screening(spark, data_dir)
    return consistency.dpd_reconciliation(
        run.portfolio_build, run.conform_history, run.close_calendar, run.hot_holdings
    )


def history_breaks(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Find gaps in a holding's history that could hide a default, and impossible jumps in DPD."""
    return consistency.history_breaks(options.screening(spark, data_dir).daily_dpd)


def _get_conformed_feeds(run: Screening) -> dict[str, DataFrame]:
    return {
        "finance": run.conform_finance,
        "cards": run.conform_cards,
        "retail": run.conform_retail,
    }
