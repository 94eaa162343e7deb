"""Arrears episodes, cure curves and approximate delinquency statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firstdue.functions.columns import HOLDING_KEYS, all_not_null
from firstdue.functions.dates import days_since, month_start
from firstdue.functions.flags import is_raised
from firstdue.functions.measures import ratio, sum_or_zero
from firstdue.operators.history import daily_dpd
from firstdue.operators.rows import union_all
from firstdue.operators.skew import HotKeys, skew_aware_join
from firstdue.sources.schemas import MONEY
from firstdue.sources.scratch import materialize

PERCENTILES = (50, 90, 99)

# 2^14 registers: at most 16 KB per month, for a standard error of 0.8%.
HLL_PRECISION = 14

# Keeps the rank error below 0.2% of the group size, with 99% confidence.
KLL_ACCURACY = 2048


def late_episodes(daily_df: DataFrame) -> DataFrame:
    """Group each holding's consecutive past-due observations into episodes.

    Each episode includes its maximum days past due and its cure date.
    """
    holding_window = Window.partitionBy(*HOLDING_KEYS).orderBy("obs_date")
    is_past_due = F.col("dpd") > 0
    return (
        daily_df.withColumns(
            {
                "starts": is_past_due
                & (F.lag("dpd", default=0).over(holding_window) <= 0),
                "next_date": F.lead("obs_date").over(holding_window),
            }
        )
        .filter(is_past_due)
        .withColumn("episode", F.count_if("starts").over(holding_window).cast("int"))
        .groupBy(*HOLDING_KEYS, "episode")
        .agg(
            F.min("obs_date").alias("start_date"),
            F.max("obs_date").alias("end_date"),
            F.count("*").alias("observed_days"),
            F.max("dpd").alias("max_dpd"),
            F.max_by("next_date", "obs_date").alias("cure_date"),
        )
    )


def fpd_cure_curve(fpd: DataFrame, history: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Compute the Kaplan-Meier curve of first payment defaulters still in arrears, per product.

    A case is a defaulter's first episode ending on or after the first due date. Uncured cases are
    right-censored at their last observation.
    """
    defaulters = materialize(
        fpd.filter(is_raised("fpd")).select(*HOLDING_KEYS, "product", "first_due")
    )
    episodes = late_episodes(
        daily_dpd(
            skew_aware_join(history, defaulters, HOLDING_KEYS, "left_semi", hot_keys)
        )
    )
    duration = days_since(F.coalesce("cure_date", "end_date"), "start_date")
    cases = (
        defaulters.join(episodes, HOLDING_KEYS)
        .filter(F.col("end_date") >= F.col("first_due"))
        .groupBy(*HOLDING_KEYS, "product")
        .agg(
            F.min_by(duration, "episode").alias("duration_days"),
            F.min_by("cure_date", "episode").alias("cure_date"),
        )
    )
    product_window = Window.partitionBy("product")
    at_risk = F.sum("cases").over(product_window.orderBy(F.desc("duration_days")))
    survival_rate = F.product(1 - ratio("cured", "at_risk")).over(
        product_window.orderBy("duration_days")
    )
    return (
        cases.groupBy("product", "duration_days")
        .agg(F.count("*").alias("cases"), F.count("cure_date").alias("cured"))
        .select("product", "duration_days", at_risk.alias("at_risk"), "cured")
        .filter(F.col("cured") > 0)
        .withColumn("still_late", survival_rate)
    )


def late_customer_sketches(history: DataFrame) -> DataFrame:
    """Count past-due observations and build a HyperLogLog sketch of their customers, per month."""
    return (
        history.filter((F.col("obs_dpd") > 0) & all_not_null("customer_id", "obs_date"))
        .groupBy(month_start("obs_date").alias("month_start"))
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg("customer_id", HLL_PRECISION).alias("sketch"),
        )
    )


def late_customers_by_period(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct past-due customers per month, per year and overall."""
    distinct_customers = F.hll_sketch_estimate(
        F.hll_union_agg("sketch", allowDifferentLgConfigK=True)
    )
    measures = [
        sum_or_zero("row_count").alias("row_count"),
        distinct_customers.alias("customers"),
    ]
    period_totals = [
        sketches.groupBy(F.date_format("month_start", pattern).alias("period")).agg(
            *measures
        )
        for pattern in ("yyyy-MM", "yyyy")
    ]
    return union_all(
        [*period_totals, sketches.agg(F.lit("all").alias("period"), *measures)]
    )


def arrears_quantiles(
    snapshots: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate balance and DPD percentiles for past-due loans, per close date and product.

    KLL sketches of integer cents and days can be merged across tasks and return observed values.
    """
    ranks = F.lit([percentile / 100 for percentile in percentiles])
    cents = (F.col("balance") * 100).cast("bigint")

    def estimate_quantiles(value: Column) -> Column:
        return F.kll_sketch_get_quantile_bigint(
            F.kll_sketch_agg_bigint(value, KLL_ACCURACY), ranks
        )

    group_cols = ["snapshot_date", "product"]
    balance = (F.col("cents").cast("decimal(20,0)") / 100).cast(MONEY)
    return (
        snapshots.filter((F.col("dpd") > 0) & all_not_null("balance"))
        .groupBy(group_cols)
        .agg(
            F.count("*").alias("row_count"),
            F.lit(list(percentiles)).alias("percentile"),
            estimate_quantiles(cents).alias("cents"),
            estimate_quantiles(F.col("dpd")).cast("array<int>").alias("dpd"),
        )
        .select(
            *group_cols,
            "row_count",
            F.inline(F.arrays_zip("percentile", "cents", "dpd")),
        )
        .select(*group_cols, "percentile", "row_count", balance.alias("balance"), "dpd")
    )
