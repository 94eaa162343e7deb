"""Unsupervised anomaly ranking of new loans relative to other loans of the same product.

The score is histogram-based (Goldstein and Dengel, "Histogram-based Outlier Score", 2012): each
feature contributes the log ratio of the product's peak bin count to the count of the value's bin.
Frequency alone cannot distinguish near from far outliers, so the distance in bins to the nearest
common bin is also added.

This needs no pairwise distances, is interpretable, and is robust to large corporate borrowers,
whose many loans form a common pattern of their own.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firstdue.fraud.patterns import get_originations, with_recent_loans
from firstdue.functions.columns import all_not_null
from firstdue.functions.dates import days_since
from firstdue.operators.ranking import rank_descending
from firstdue.operators.rows import max_row_per_key
from firstdue.operators.skew import NO_KNOWN_HOT_KEYS, HotKeys
from firstdue.sources.scratch import materialize

ORIGINATION_FEATURES = ("amount", "wait_days", "holders", "recent_loans")

# A bin is common if it has at least this fraction of the peak bin count and this many loans.
COMMON_SHARE_OF_PEAK = 0.02
COMMON_LOANS = 3

# Sentinel used by the source systems for a missing due date.
NULL_DATE_SENTINEL = date(1900, 1, 1)


def build_origination_features(
    portfolio: DataFrame, hot_customers: HotKeys = NO_KNOWN_HOT_KEYS
) -> DataFrame:
    """Return one row of `ORIGINATION_FEATURES` per loan, using the terms of its first snapshot.

    `customer_id` is the holder with the most loans in the preceding 30 days, and `recent_loans` is
    that count. Both columns and `holders` are null if no holder has a valid id.
    """
    term_cols = ["product", "amount", "opened_date", "wait_days"]
    snapshots = portfolio.filter(all_not_null("loan_id")).withColumns(
        {
            "earliness": -F.unix_date("snapshot_date"),
            "wait_days": days_since(
                F.nullif("first_due", F.lit(NULL_DATE_SENTINEL)), "opened_date"
            ),
        }
    )
    borrower_stats = (
        with_recent_loans(get_originations(portfolio), hot=hot_customers)
        .groupBy("loan_id")
        .agg(
            F.count("*").alias("holders"),
            F.max(F.struct("recent_loans", "customer_id")).alias("busiest"),
        )
    )
    return (
        max_row_per_key(snapshots, ["loan_id"], ["earliness", *term_cols])
        .join(borrower_stats, "loan_id", "left")
        .select(
            "loan_id",
            "busiest.customer_id",
            *term_cols,
            "holders",
            "busiest.recent_loans",
        )
    )


def origination_anomalies(loans: DataFrame) -> DataFrame:
    """Add each loan's anomaly `score`, top contributing feature (`main_reason`) and `rank`.

    Null features contribute zero. The histograms are safe to broadcast: bins are logarithmic, so
    each product has at most a few hundred regardless of the data.
    """
    loans = materialize(loans)
    histograms = _compute_rarity_scores(loans)
    feature_scores = {
        feature: F.coalesce(F.col("rarities")[_log_bin(feature)], F.lit(0.0))
        for feature in ORIGINATION_FEATURES
    }
    top_feature = F.greatest(
        *(
            F.struct(
                feature_scores[feature].alias("points"), F.lit(feature).alias("trait")
            )
            for feature in ORIGINATION_FEATURES
        )
    )
    scored = loans.join(
        F.broadcast(histograms), F.col("product").eqNullSafe(F.col("peers")), "left"
    ).select(
        *loans.columns,
        sum(feature_scores.values()).alias("score"),
        F.when(top_feature["points"] > 0, top_feature["trait"]).alias("main_reason"),
    )
    return rank_descending(materialize(scored), ["score"], "rank")


def _compute_rarity_scores(loans: DataFrame) -> DataFrame:
    """Return one row per product (`peers`) with a map from histogram bin to rarity score."""
    bin_index = F.col("bin.number")
    count = F.col("count")
    window = Window.partitionBy("peers", "bin.trait")
    peak_count = F.max(count).over(window)
    min_common_count = F.greatest(
        F.col("peak") * COMMON_SHARE_OF_PEAK, F.lit(COMMON_LOANS)
    )
    common_bin = F.when(count >= F.least(min_common_count, "peak"), bin_index)
    distance_below = bin_index - F.max(common_bin).over(window.orderBy(bin_index))
    distance_above = (
        F.min(common_bin).over(window.orderBy(bin_index.desc())) - bin_index
    )
    bins = F.explode(F.array(*map(_log_bin, ORIGINATION_FEATURES)))
    return (
        loans.select(F.col("product").alias("peers"), bins.alias("bin"))
        .filter(bin_index.isNotNull())
        .groupBy("peers", "bin")
        .count()
        .withColumn("peak", peak_count)
        .withColumn(
            "rarity",
            F.log2(F.col("peak") / count) + F.least(distance_below, distance_above),
        )
        .groupBy("peers")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("bin", "rarity"))).alias(
                "rarities"
            )
        )
    )


def _log_bin(trait: str) -> Column:
    """Bin a feature on a signed log scale, with two bins per doubling in magnitude."""
    value = F.col(trait)
    bin_index = F.signum(value) * F.floor(2 * F.log2(F.abs(value).cast("double") + 1))
    return F.struct(F.lit(trait).alias("trait"), bin_index.cast("int").alias("number"))
