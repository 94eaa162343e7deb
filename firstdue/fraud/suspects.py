"""Prioritized investigation lists and samples for manual review."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firstdue.functions.columns import HOLDING_KEYS, all_not_null
from firstdue.functions.flags import NEVER_PAID, any_signal_raised
from firstdue.functions.measures import ratio, signal_counts, sum_or_zero
from firstdue.operators.ranking import rank_descending
from firstdue.operators.rows import top_n_per_key
from firstdue.sources.scratch import materialize


def customer_watchlist(mart: DataFrame) -> DataFrame:
    """Rank customers with a flagged loan by never-paid loans, flagged loans and flagged balance."""
    is_flagged = any_signal_raised()
    flagged_customers = (
        mart.filter(all_not_null(*HOLDING_KEYS))
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("loans"),
            F.count_if(is_flagged).alias("flagged_loans"),
            *signal_counts(),
            sum_or_zero(F.when(is_flagged, F.col("balance"))).alias("flagged_balance"),
            F.min(F.when(is_flagged, F.col("first_due"))).alias("first_flagged_due"),
        )
        .filter(F.col("flagged_loans") > 0)
    )
    rank_cols = ["never_pay_loans", "flagged_loans", "flagged_balance"]
    return rank_descending(materialize(flagged_customers), rank_cols, "priority")


def top_never_pay(mart: DataFrame, n: int = 10) -> DataFrame:
    """Return the `n` largest never-paid, still delinquent balances per month and product."""
    group_keys = ["report_year", "report_month", "product"]
    never_paid = mart.filter(F.col("risk_class") == NEVER_PAID)
    top_balances = top_n_per_key(
        never_paid, group_keys, [F.desc_nulls_last("balance"), *HOLDING_KEYS], n
    )
    return top_balances.select(
        *group_keys, "place", *HOLDING_KEYS, "balance", "latest_dpd"
    )


def review_sample(mart: DataFrame, rows_per_stratum: int = 25) -> DataFrame:
    """Draw a sample stratified by year and risk class, with sampling weights.

    Selects the holdings with the smallest `ticket`, the SHA-256 hash of `<loan>:<customer>`, so an
    auditor can reproduce the sample with any tool.
    """
    key_hash = F.sha2(F.concat_ws(":", *HOLDING_KEYS), 256)
    stratum = F.struct("report_year", "risk_class").alias("stratum")
    population = materialize(
        mart.filter(all_not_null(*HOLDING_KEYS)).select(*HOLDING_KEYS, stratum)
    )
    stratum_sizes = population.groupBy("stratum").agg(
        F.count("*").alias("stratum_size")
    )
    weight = ratio("stratum_size", F.least("stratum_size", F.lit(rows_per_stratum)))
    return (
        top_n_per_key(
            population.withColumn("ticket", key_hash),
            ["stratum"],
            ["ticket"],
            rows_per_stratum,
        )
        .join(stratum_sizes, "stratum")
        .select(
            *HOLDING_KEYS, "stratum.*", "ticket", "stratum_size", weight.alias("weight")
        )
    )


def find_heavy_hitters(history: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find customers with more than `min_share` of all delinquent observations.

    Partial aggregation before the shuffle makes a hot key no more expensive than any other, so
    `estimated_rows` can be an exact count.
    """
    delinquent = history.filter((F.col("obs_dpd") > 0) & all_not_null("customer_id"))
    counts = delinquent.groupBy("customer_id").agg(F.count("*").alias("estimated_rows"))
    with_total = counts.withColumn(
        "total_rows", counts.agg(F.sum("estimated_rows")).scalar()
    )
    return with_total.filter(F.col("estimated_rows") > F.col("total_rows") * min_share)
