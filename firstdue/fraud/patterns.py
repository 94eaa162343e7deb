"""Detection of borrowing patterns associated with fraud.

A single customer may hold a large share of all loans, so loans are never compared pairwise.
Instead, they are aggregated per customer and day and compared using a running sum. Such a customer
may also open all their loans on one day, so the join back salts the `hot` customer keys.
"""

from __future__ import annotations

from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firstdue.config import ScreeningConfig
from firstdue.functions.columns import HOLDING_KEYS, all_not_null
from firstdue.functions.dates import days_since, month_index
from firstdue.functions.flags import SIGNALS, any_signal_raised, indicator, is_raised
from firstdue.functions.measures import ratio
from firstdue.operators.skew import NO_KNOWN_HOT_KEYS, HotKeys, skew_aware_join


def detect_fpd_spikes(
    fpd: DataFrame,
    baseline_months: int = 6,
    factor: Fraction = Fraction(3, 2),
    min_defaults: int = 5,
) -> DataFrame:
    """Compare each product's monthly FPD rate with its rate over the preceding calendar months.

    A spike has at least `min_defaults` defaults and at least `factor` times the baseline rate.
    """
    baseline_window = (
        Window.partitionBy("product")
        .orderBy(month_index("report_year", "report_month"))
        .rangeBetween(-baseline_months, -1)
    )
    baseline_loans = F.sum("loans").over(baseline_window)
    baseline_defaults = F.sum("fpd_loans").over(baseline_window)

    def to_decimal(count: Column) -> Column:
        return count.cast("decimal(19,0)")

    meets_threshold = to_decimal(
        F.col("fpd_loans")
    ) * baseline_loans * factor.denominator >= (
        to_decimal(baseline_defaults) * F.col("loans") * factor.numerator
    )
    return (
        fpd.groupBy("product", "report_year", "report_month")
        .agg(
            F.count("*").alias("loans"), F.count_if(is_raised("fpd")).alias("fpd_loans")
        )
        .withColumns(
            {
                "fpd_rate": ratio("fpd_loans", "loans"),
                "baseline_rate": ratio(baseline_defaults, baseline_loans),
                "spike": F.coalesce(
                    (F.col("fpd_loans") >= min_defaults) & meets_threshold, F.lit(False)
                ),
            }
        )
    )


def get_originations(snapshots: DataFrame) -> DataFrame:
    """Return the earliest `opened_date` for each holding with non-null ids."""
    valid_snapshots = snapshots.filter(all_not_null(*HOLDING_KEYS))
    return valid_snapshots.groupBy(*HOLDING_KEYS).agg(
        F.min("opened_date").alias("opened_date")
    )


def with_recent_loans(
    originations: DataFrame, lookback_days: int = 30, hot: HotKeys = NO_KNOWN_HOT_KEYS
) -> DataFrame:
    """Add `recent_loans`, the count of the customer's other recently opened loans.

    The window covers the loan's opening date and the preceding `lookback_days`.
    """
    day_keys = ["customer_id", "opened_date"]
    lookback_window = (
        Window.partitionBy("customer_id")
        .orderBy(F.unix_date("opened_date"))
        .rangeBetween(-lookback_days, 0)
    )
    other_loan_count = F.sum("count").over(lookback_window) - 1
    daily_counts = (
        originations.groupBy(day_keys)
        .count()
        .select(*day_keys, other_loan_count.alias("recent_loans"))
    )
    return skew_aware_join(originations, daily_counts, day_keys, hot=hot)


def loan_stacking(
    originations: DataFrame,
    mart: DataFrame,
    min_recent: int = 2,
    hot: HotKeys = NO_KNOWN_HOT_KEYS,
) -> DataFrame:
    """Find loans opened shortly after at least `min_recent` other loans of the same customer."""
    stacked_loans = with_recent_loans(originations, hot=hot).filter(
        F.col("recent_loans") >= min_recent
    )
    return _with_outcome(stacked_loans, "recent_loans", mart)


def get_delinquency_intervals(
    daily_dpd: DataFrame, max_valid_days: int = 31
) -> DataFrame:
    """Return the half-open intervals [`start`, `stop`) in which a holding was known delinquent.

    A delinquent observation is valid from the following day through the holding's next observation
    date, for at most `max_valid_days`. A holding's intervals do not overlap.
    """
    next_obs_date = F.lead("obs_date").over(
        Window.partitionBy(*HOLDING_KEYS).orderBy("obs_date")
    )
    last_valid_date = F.least(next_obs_date, F.date_add("obs_date", max_valid_days))
    return (
        daily_dpd.withColumns(
            {"start": F.date_add("obs_date", 1), "stop": F.date_add(last_valid_date, 1)}
        )
        .filter(F.col("dpd") > 0)
        .select(*HOLDING_KEYS, "start", "stop")
    )


def opened_while_late(
    originations: DataFrame,
    intervals: DataFrame,
    mart: DataFrame,
    hot: HotKeys = NO_KNOWN_HOT_KEYS,
) -> DataFrame:
    """Find loans opened while the customer was known delinquent on others, and count those others.

    Uses a running sum per customer: each interval from `get_delinquency_intervals` contributes +1
    at its start and -1 at its stop.
    """

    def build_event(date_col: str, delta: int) -> Column:
        return F.struct(
            F.col(date_col).alias("opened_date"), F.lit(delta).alias("change")
        )

    day_keys = ["customer_id", "opened_date"]
    running_window = Window.partitionBy("customer_id").orderBy("opened_date")
    delinquent_counts = (
        intervals.select(
            "customer_id",
            F.inline(F.array(build_event("start", 1), build_event("stop", -1))),
        )
        .unionByName(originations.select(*day_keys, F.lit(0).alias("change")))
        .groupBy(day_keys)
        .agg(
            F.sum("change").alias("change"),
            F.bool_or(F.col("change") == 0).alias("opens"),
        )
        .withColumn("late", F.sum("change").over(running_window))
        .filter(F.col("opens") & (F.col("late") > 0))
        .select(*day_keys, "late")
    )
    opened_in_interval = (F.col("start") <= F.col("opened_date")) & (
        F.col("opened_date") < F.col("stop")
    )
    delinquent_at_opening = (
        originations.join(intervals, HOLDING_KEYS)
        .filter(opened_in_interval)
        .select(*HOLDING_KEYS, "start")
    )
    loans_with_counts = (
        skew_aware_join(originations, delinquent_counts, day_keys, hot=hot)
        .join(delinquent_at_opening, HOLDING_KEYS, "left")
        .withColumn("late_loans", F.col("late") - indicator(F.col("start").isNotNull()))
    )
    return _with_outcome(
        loans_with_counts.filter(F.col("late_loans") > 0), "late_loans", mart
    )


def card_bust_out(
    mart: DataFrame,
    cards: DataFrame,
    config: ScreeningConfig,
    window_days: int = 90,
    min_utilization: Decimal = Decimal("0.9"),
) -> DataFrame:
    """Find flagged cards that reached `min_utilization` within `window_days` of opening."""
    flagged_cards = mart.filter(
        (F.col("product") == config.card_product) & any_signal_raised()
    )
    high_utilization = (
        cards.filter(
            (F.col("amount") > 0)
            & (F.col("balance") >= F.col("amount") * min_utilization)
        )
        .groupBy(*HOLDING_KEYS, "snapshot_date")
        .agg(F.max(ratio("balance", "amount")).alias("usage"))
    )
    return (
        flagged_cards.join(high_utilization, HOLDING_KEYS)
        .filter(days_since("snapshot_date", "opened_date").between(0, window_days))
        .groupBy(*HOLDING_KEYS, "opened_date", *SIGNALS)
        .agg(
            F.min("snapshot_date").alias("first_maxed_date"),
            F.max("usage").alias("peak_usage"),
        )
        .select(
            *HOLDING_KEYS, "opened_date", "first_maxed_date", "peak_usage", *SIGNALS
        )
    )


def reaged_loans(
    monthly_book: DataFrame, config: ScreeningConfig, dpd_threshold: int = 30
) -> DataFrame:
    """Find re-aged loans, whose DPD fell to `dpd_threshold` or below with no drop in balance.

    Curing a delinquency requires a payment, so resetting or restarting DPD without one masks a
    default. Only consecutive months are compared, and only if the first has a positive balance.
    Results for cards are not `conclusive`, because new spending can offset a payment.
    """
    previous_snapshot = F.lag(
        F.struct("month_start", "snapshot_date", "dpd", "balance")
    ).over(Window.partitionBy("loan_id").orderBy("month_start"))
    is_consecutive = F.add_months("before.month_start", 1) == F.col("month_start")
    was_reset = (F.col("before.dpd") > dpd_threshold) & F.col("dpd").between(
        0, dpd_threshold
    )
    no_paydown = (F.col("before.balance") > 0) & (
        F.col("balance") >= F.col("before.balance")
    )
    return (
        monthly_book.withColumn("before", previous_snapshot)
        .filter(is_consecutive & was_reset & no_paydown)
        .select(
            "loan_id",
            "product",
            "snapshot_date",
            "dpd",
            "balance",
            F.col("before.snapshot_date").alias("previous_date"),
            F.col("before.dpd").alias("previous_dpd"),
            F.col("before.balance").alias("previous_balance"),
            (~F.col("product").eqNullSafe(config.card_product)).alias("conclusive"),
        )
    )


def _with_outcome(loans: DataFrame, metric_col: str, mart: DataFrame) -> DataFrame:
    outcomes = mart.select(*HOLDING_KEYS, "fpd", "never_pay")
    return loans.select(*HOLDING_KEYS, "opened_date", metric_col).join(
        outcomes, HOLDING_KEYS, "left"
    )
