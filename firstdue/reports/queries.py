"""Reports for credit risk management."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from firstdue.plans.options import DEFAULTS, Options
from firstdue.reports import ageing, arrears, sensitivity, signals
from firstdue.session import run_concurrently
from firstdue.sources.scratch import materialize


def default_rates(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Compute the three default rates by first due month and product, with subtotals."""
    return signals.default_rates(options.screening(spark, data_dir).default_mart)


def signals_by_month(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Count tested and flagged holdings for each signal by its own report month."""
    run = options.screening(spark, data_dir).share("portfolio_build", "late_days")
    fpd, spd, never_pay = run.stages("fpd_result", "spd_result", "never_pay_result")
    return signals.signals_by_month({"fpd": fpd, "spd": spd, "never_pay": never_pay})


def signal_overlap(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Report the overlap between flags and risk classes, by count and exposure."""
    return signals.signal_overlap(options.screening(spark, data_dir).default_mart)


def class_migration(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Compute the migration of holdings between risk classes since the previous run."""
    previous_mart, current_mart = run_concurrently(
        spark,
        lambda: options.replayed().screening(spark, data_dir).default_mart,
        lambda: options.screening(spark, data_dir).default_mart,
    )
    return signals.class_migration(previous_mart, current_mart)


def window_sweep(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Measure the sensitivity of default counts to the payment window length."""
    run = options.screening(spark, data_dir).share("fpd_at_close", "late_days")
    fpd_at_close, late_days, hot_loans = run.stages(
        "fpd_at_close", "late_days", "hot_loans"
    )
    return sensitivity.window_sweep(fpd_at_close, late_days, run.config, hot_loans)


def tolerance_sweep(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Measure the sensitivity of risk classes to the never-pay tolerance."""
    return sensitivity.tolerance_sweep(
        options.screening(spark, data_dir).never_pay_result
    )


def monthly_book(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Return one state and ageing bucket per loan and month, across all holders and closes."""
    return ageing.monthly_book(options.screening(spark, data_dir).portfolio_union)


def portfolio_ageing(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Aggregate loan counts and balances by month, product and ageing bucket."""
    return ageing.portfolio_ageing(monthly_book(spark, data_dir, options))


def vintage_curves(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Compute the share of each monthly vintage ever over 30 days past due, by months on book."""
    return ageing.vintage_curves(monthly_book(spark, data_dir, options))


def roll_rates(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Compute month-over-month transition rates between ageing buckets."""
    run = options.screening(spark, data_dir)
    return ageing.roll_rates(
        ageing.monthly_book(run.portfolio_union), run.close_calendar
    )


def roll_forecast(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Forecast how many loans on book will be over 90 DPD in each of the next twelve months."""
    run = options.screening(spark, data_dir)
    book = ageing.monthly_book(run.portfolio_union)
    buckets = materialize(book.select("loan_id", "month_start", "product", "bucket"))
    return ageing.roll_forecast(buckets, ageing.roll_rates(buckets, run.close_calendar))


def late_episodes(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Return each holding's arrears episodes, with maximum days past due and cure date."""
    return arrears.late_episodes(options.screening(spark, data_dir).daily_dpd)


def fpd_cure_curve(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Estimate time to cure for first payment defaulters, treating uncured cases as censored."""
    run = options.screening(spark, data_dir)
    return arrears.fpd_cure_curve(run.fpd_result, run.conform_history, run.hot_holdings)


def approx_late_customers(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Store monthly sketches of past-due customers; estimate counts by month, year and overall."""
    run = options.screening(spark, data_dir)
    sketches = arrears.late_customer_sketches(run.conform_history)
    return arrears.late_customers_by_period(
        run.warehouse.replace("late_customer_sketches", sketches)
    )


def approx_arrears_quantiles(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Estimate median and tail percentiles of balance and days past due for loans in arrears."""
    return arrears.arrears_quantiles(options.screening(spark, data_dir).portfolio_union)
