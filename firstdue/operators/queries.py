"""Queries that expose intermediate screening results for auditing and debugging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firstdue.functions.columns import HOLDING_KEYS
from firstdue.operators import first_payment, second_payment
from firstdue.plans.options import DEFAULTS, Options


def conform_finance(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Return the consumer-finance feed in the portfolio schema, with integer dates parsed."""
    return options.screening(spark, data_dir).conform_finance


def conform_cards(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Return the card feed in the portfolio schema, with the credit limit as `amount`."""
    return options.screening(spark, data_dir).conform_cards


def conform_retail(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Return the retail feed (all other loans) in the portfolio schema, with product families."""
    return options.screening(spark, data_dir).conform_retail


def portfolio_union(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Return the union of the three conformed feeds, before first due dates are resolved."""
    return options.screening(spark, data_dir).portfolio_union


def conform_history(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Return the delinquency history with normalized IDs and labels."""
    return options.screening(spark, data_dir).conform_history


def daily_dpd(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Return one days-past-due value per holding and day, flagging days with conflicting values."""
    return options.screening(spark, data_dir).daily_dpd


def infer_first_due(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Infer each holding's first due date from its recent history."""
    return options.screening(spark, data_dir).infer_first_due


def fpd_evidence(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Return the holdings observed past due in a first payment window."""
    return options.screening(spark, data_dir).fpd_evidence


def fpd_confirm(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Return each snapshot's FPD flag before and after checking its first payment window."""
    run = options.screening(spark, data_dir).share("fpd_at_close")
    return first_payment.fpd_confirm(
        run.fpd_at_close, run.fpd_evidence, run.hot_holdings
    )


def observation_sequence(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Return each observation in a first payment window with its sequence number and day offset."""
    run = options.screening(spark, data_dir)
    return first_payment.observation_sequence(
        run.conform_history, run.fpd_at_close, run.config, run.hot_loans
    )


def spd_window_join(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Return each observation in a second payment window with its day offset."""
    run = options.screening(spark, data_dir)
    observations = second_payment.spd_window_join(
        run.conform_history, run.spd_candidates, run.config, run.hot_holdings
    )
    return observations.select(
        *HOLDING_KEYS, "second_due", "obs_date", "obs_dpd", "day_offset"
    )


def spd_first_late_day(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Return the first and minimum days past due across late days in the second payment window."""
    run = options.screening(spark, data_dir)
    audit = second_payment.spd_audit_trail(
        run.late_days, run.spd_candidates, run.config
    )
    return audit.select(
        *HOLDING_KEYS, "spd_first_date", F.col("first_dpd").alias("spd_dpd"), "min_dpd"
    )


def spd_excluding_fpd(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Return second payment default results, excluding holdings with a first payment default."""
    return (
        options.with_rules(spd_excludes_fpd=True).screening(spark, data_dir).spd_result
    )


def last_observation(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Return the latest observation date per holding and product."""
    return options.screening(spark, data_dir).last_observation


def never_pay_flag(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Return the never-pay flag for every snapshot."""
    return options.screening(spark, data_dir).never_pay_flag


def never_pay_any_payment(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Return never-pay results, counting any non-delinquent day after `first_due` as a payment."""
    return (
        options.with_rules(payment_evidence="any")
        .screening(spark, data_dir)
        .never_pay_result
    )
