"""Monthly loan book reports: ageing, vintage curves, roll rates and a roll rate forecast.

The book has one row per loan and month, so per-loan windows are bounded by the number of months.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firstdue.functions.columns import all_not_null
from firstdue.functions.dates import month_start
from firstdue.functions.measures import ratio, sum_or_zero
from firstdue.sources.scratch import materialize

DEFAULTED = "over_90"
EXITED = "gone"
BUCKETS = ("unknown", "current", "1_30", "31_60", "61_90", DEFAULTED)


def ageing_bucket(dpd: Column) -> Column:
    """Map days past due to one of the ageing `BUCKETS`."""
    return (
        F.when(dpd > 90, DEFAULTED)
        .when(dpd > 60, "61_90")
        .when(dpd > 30, "31_60")
        .when(dpd > 0, "1_30")
        .when(dpd == 0, "current")
        .otherwise("unknown")
    )


def monthly_book(snapshots: DataFrame) -> DataFrame:
    """Return the latest snapshot per loan and month, breaking ties by highest days past due."""
    state = F.struct("snapshot_date", "dpd", "balance", "product", "opened_date")
    return (
        snapshots.filter(all_not_null("loan_id"))
        .groupBy(
            "loan_id", month_start("snapshot_date").alias("month_start"), "customer_id"
        )
        .agg(F.max(state).alias("state"))
        .groupBy("loan_id", "month_start")
        .agg(F.max("state").alias("state"), F.count("customer_id").alias("holders"))
        .select(
            "loan_id",
            "month_start",
            "state.snapshot_date",
            "state.product",
            "state.opened_date",
            "state.dpd",
            "state.balance",
            "holders",
            ageing_bucket(F.col("state.dpd")).alias("bucket"),
        )
    )


def portfolio_ageing(book: DataFrame) -> DataFrame:
    """Compute loan count, balance and share of balance per month, product and ageing bucket."""
    product_balance = F.sum("total_balance").over(
        Window.partitionBy("month_start", "product")
    )
    return (
        book.groupBy("month_start", "product", "bucket")
        .agg(F.count("*").alias("loans"), sum_or_zero("balance").alias("total_balance"))
        .withColumn("balance_share", ratio("total_balance", product_balance))
    )


def vintage_curves(book: DataFrame, dpd_threshold: int = 30) -> DataFrame:
    """Compute the cumulative bad rate for each monthly vintage, by months on book."""
    cohorts = materialize(
        book.groupBy("loan_id")
        .agg(
            month_start(F.min("opened_date")).alias("vintage"),
            F.min(F.when(F.col("dpd") > dpd_threshold, F.col("month_start"))).alias(
                "bad_month"
            ),
            F.max("month_start").alias("last_month"),
        )
        .groupBy("vintage", "bad_month")
        .agg(F.count("*").alias("size"), F.max("last_month").alias("last_month"))
    )
    latest_month = cohorts.agg(F.max("last_month")).scalar()
    is_bad = F.col("bad_month") <= F.add_months("vintage", "age")
    return (
        cohorts.withColumn(
            "oldest", F.months_between(latest_month, "vintage").cast("int")
        )
        .filter(F.col("oldest") >= 0)
        .withColumn("age", F.explode(F.sequence(F.lit(0), "oldest")))
        .groupBy("vintage", "age")
        .agg(
            F.sum("size").alias("loans"),
            sum_or_zero(F.when(is_bad, F.col("size"))).alias("bad_loans"),
        )
        .withColumn("bad_rate", ratio("bad_loans", "loans"))
    )


def roll_rates(book: DataFrame, close_calendar: DataFrame) -> DataFrame:
    """Compute month-over-month transition rates between ageing buckets, per product.

    Transitions into a month without a close are excluded because their outcome is unknown.
    The closed months are bounded by the run's date range, so they are safe to broadcast.
    """
    closed_months = close_calendar.select(month_start("close_date").alias("next_month"))
    next_state = F.lead(F.struct("month_start", "bucket")).over(
        Window.partitionBy("loan_id").orderBy("month_start")
    )
    remains_on_book = F.col("following.month_start") == F.col("next_month")
    total_transitions = F.sum("moves").over(
        Window.partitionBy("product", "from_bucket")
    )
    return (
        book.withColumns(
            {"following": next_state, "next_month": F.add_months("month_start", 1)}
        )
        .join(F.broadcast(closed_months), "next_month", "left_semi")
        .groupBy(
            "product",
            F.col("bucket").alias("from_bucket"),
            F.when(remains_on_book, F.col("following.bucket"))
            .otherwise(EXITED)
            .alias("to_bucket"),
        )
        .agg(F.count("*").alias("moves"))
        .withColumn("roll_rate", ratio("moves", total_transitions))
    )


def roll_forecast(book: DataFrame, rates: DataFrame, months: int = 12) -> DataFrame:
    """Forecast cumulative defaults among the latest month's loans at each monthly horizon.

    Each product's roll rates form a Markov chain with defaulted and exited as absorbing states.
    Its transition matrix has at most one entry per pair of buckets, so it fits in a single row.
    """
    latest_month = book.agg(F.max("month_start")).scalar()
    initial_counts = (
        book.filter(F.col("month_start") == latest_month)
        .groupBy("product", "bucket")
        .agg(F.count("*").alias("loans"))
    )
    transitions = F.sort_array(
        F.collect_list(F.struct("from_bucket", "to_bucket", "roll_rate"))
    )
    transition_matrices = (
        rates.filter(F.col("from_bucket") != DEFAULTED)
        .groupBy(F.col("product").alias("chain"))
        .agg(transitions.alias("moves"))
    )
    probability = _default_probabilities(F.col("moves"), F.col("horizon"))[
        F.col("bucket")
    ]
    return (
        initial_counts.join(
            transition_matrices, F.col("product").eqNullSafe(F.col("chain")), "left"
        )
        .withColumn("horizon", F.explode(F.sequence(F.lit(1), F.lit(months))))
        .select(
            "product", "bucket", "horizon", "loans", probability.alias("probability")
        )
        .withColumn("expected_loans", F.col("loans") * F.col("probability"))
    )


def _default_probabilities(transitions: Column, months: Column) -> Column:
    """Map each bucket to its probability of default within `months` months."""

    def step_backward(probabilities: Column, _month: Column) -> Column:
        def update_probability(bucket: Column, current_probability: Column) -> Column:
            outgoing = F.filter(
                transitions, lambda transition: transition.from_bucket == bucket
            )
            weighted_sum = F.aggregate(
                outgoing,
                F.lit(0.0),
                lambda acc, transition: acc
                + transition.roll_rate * probabilities[transition.to_bucket],
            )
            return F.when(F.size(outgoing) > 0, weighted_sum).otherwise(
                current_probability
            )

        return F.transform_values(probabilities, update_probability)

    states = [*BUCKETS, EXITED]
    default_indicators = [float(state == DEFAULTED) for state in states]
    terminal_probabilities = F.map_from_arrays(
        F.lit(states), F.lit(default_indicators)
    ).cast("map<string,double>")
    return F.aggregate(
        F.sequence(F.lit(1), months), terminal_probabilities, step_backward
    )
