"""Evaluation of default flags and fraud leads as predictors of loan write-offs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firstdue.functions.columns import HOLDING_KEYS, all_not_null
from firstdue.functions.flags import SIGNALS, is_raised
from firstdue.functions.measures import ratio
from firstdue.operators.skew import HotKeys, sample_keys, skew_aware_join

# The `loan_status` of a written-off loan in the history table.
WRITTEN_OFF = "CASTIGADO"


def signal_precision(
    mart: DataFrame, history: DataFrame, leads: Mapping[str, DataFrame]
) -> DataFrame:
    """Compute precision and recall per report year for the three flags and for each lead.

    Args:
        leads: Mapping from lead name to its flagged holdings, or to its flagged customers if the
            DataFrame has no `loan_id` column.
    """
    holdings = mart.filter(all_not_null(*HOLDING_KEYS)).select(
        *HOLDING_KEYS, "report_year", *SIGNALS
    )
    hot_keys = HotKeys.find_each(
        sample_keys(holdings), [["loan_id"], ["customer_id"], HOLDING_KEYS]
    )
    written_off = history.filter(F.col("loan_status") == WRITTEN_OFF).select("loan_id")
    for name, flagged in {"lost": written_off, **leads}.items():
        join_keys = [key for key in HOLDING_KEYS if key in flagged.columns]
        flags = flagged.select(join_keys).distinct().withColumn(name, F.lit(True))
        holdings = skew_aware_join(
            holdings,
            flags,
            join_keys,
            "left",
            next(h for h in hot_keys if h.columns == join_keys),
        )

    def build_counts(name: str, is_flagged: Column) -> Column:
        return F.struct(
            F.lit(name).alias("signal"),
            F.count("*").alias("loans"),
            F.count_if("lost").alias("lost_loans"),
            F.count_if(is_flagged).alias("marked_loans"),
            F.count_if(is_flagged & F.col("lost")).alias("hits"),
        )

    signals = {name: is_raised(name) for name in SIGNALS} | {
        name: F.col(name) for name in leads
    }
    return (
        holdings.groupBy("report_year")
        .agg(
            F.array(*(build_counts(*signal) for signal in signals.items())).alias(
                "signals"
            )
        )
        .select("report_year", F.inline("signals"))
        .withColumn("precision_rate", ratio("hits", "marked_loans"))
        .withColumn("recall_rate", ratio("hits", "lost_loans"))
    )
