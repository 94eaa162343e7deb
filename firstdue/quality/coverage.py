"""Coverage checks for loans excluded from screening and feeds incomplete on a close date."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firstdue.config import ScreeningConfig
from firstdue.functions.columns import HOLDING_KEYS, all_not_null
from firstdue.operators.first_payment import in_first_due_month
from firstdue.operators.portfolio import opened_in_scope
from firstdue.operators.rows import union_with_label


def mart_exclusions(
    snapshots: DataFrame,
    portfolio: DataFrame,
    close_dates: DataFrame,
    config: ScreeningConfig,
) -> DataFrame:
    """Return holdings excluded from the mart, each with the first eligibility check it fails.

    Args:
        snapshots: All rows from the three feeds, as returned by `normalize_feed`.
    """
    feed_rows = snapshots.select(
        *HOLDING_KEYS, opened_in_scope(config).alias("in_scope")
    )
    portfolio_rows = portfolio.select(
        *HOLDING_KEYS,
        "first_due",
        "snapshot_date",
        in_first_due_month().alias("in_mart"),
    )
    last_close = close_dates.agg(F.max("close_date")).scalar()
    reason = (
        F.when(F.col("rows_in_scope") == 0, "opened_out_of_scope")
        .when(F.col("rows_at_closes") == 0, "no_close")
        .when(F.col("first_due").isNull(), "no_first_due")
        .when(F.col("first_due") > last_close, "not_due_yet")
        .otherwise("no_close_in_due_month")
    )
    return (
        feed_rows.unionByName(portfolio_rows, allowMissingColumns=True)
        .groupBy(*HOLDING_KEYS)
        .agg(
            F.count_if("in_scope").alias("rows_in_scope"),
            F.count("snapshot_date").alias("rows_at_closes"),
            F.count_if("in_mart").alias("rows_in_mart"),
            F.min("first_due").alias("first_due"),
        )
        .filter(F.col("rows_in_mart") == 0)
        .select(*HOLDING_KEYS, reason.alias("reason"), "first_due")
    )


def close_completeness(
    feeds: Mapping[str, DataFrame], close_dates: DataFrame
) -> DataFrame:
    """Count rows, loans, new loans and missing loans per conformed feed and close date.

    A loan is expected on every close date from its first appearance through its last. A running
    total of entries and exits gives the missing count without cross joining loans and close dates.
    """
    close_date = F.col("close_date")
    loan_id = F.col("loan_id")
    loan_window = Window.partitionBy("source", "loan_id")
    feed_counts = (
        union_with_label(feeds, "source")
        .groupBy("source", "loan_id", F.col("snapshot_date").alias("close_date"))
        .agg(F.count("*").alias("row_count"))
        .withColumn(
            "enters",
            loan_id.isNotNull() & (close_date == F.min(close_date).over(loan_window)),
        )
        .withColumn(
            "exits",
            loan_id.isNotNull() & (close_date == F.max(close_date).over(loan_window)),
        )
        .groupBy("source", "close_date")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.count(loan_id).alias("loans"),
            F.count_if("enters").alias("new_loans"),
            F.count_if("exits").alias("leaving"),
        )
    )
    date_spine = close_dates.select(
        F.explode(F.lit(list(feeds))).alias("source"), "close_date"
    )
    feed_window = Window.partitionBy("source").orderBy("close_date")
    expected = F.sum(F.col("new_loans") - F.col("leaving")).over(feed_window) + F.col(
        "leaving"
    )
    return (
        date_spine.join(feed_counts, ["source", "close_date"], "left")
        .fillna(0)
        .withColumn("missing_loans", expected - F.col("loans"))
        .drop("leaving")
    )


def unclassified_loans(fpd: DataFrame, never_pay: DataFrame) -> DataFrame:
    """Return mart holdings that have no never-pay flag or risk class, each with the reason."""
    classified = never_pay.select(*HOLDING_KEYS, F.struct("product").alias("latest"))
    reason = (
        F.when(~all_not_null(*HOLDING_KEYS), "unknown_id")
        .when(F.col("product").isNull(), "no_family")
        .when(F.col("latest").isNull(), "no_history")
        .when(~F.col("product").eqNullSafe(F.col("latest.product")), "product_changed")
    )
    return (
        fpd.join(classified, HOLDING_KEYS, "left")
        .select(*HOLDING_KEYS, "product", "balance", "fpd", reason.alias("reason"))
        .filter(all_not_null("reason"))
    )
