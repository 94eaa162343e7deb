"""Reports on default rates, signal overlap and risk class migration between runs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firstdue.functions.columns import HOLDING_KEYS, all_not_null
from firstdue.functions.flags import SIGNALS, is_raised
from firstdue.functions.measures import ratio, signal_counts, sum_or_zero
from firstdue.operators.rows import union_with_label
from firstdue.sources.scratch import materialize

MONTH_COLUMNS = ["report_year", "report_month"]

# Grouping columns for each aggregation level of `default_rates`.
_GROUPING_SETS = {
    "month_product": [*MONTH_COLUMNS, "product"],
    "month": MONTH_COLUMNS,
    "product": ["product"],
    "all": [],
}


def default_rates(mart: DataFrame) -> DataFrame:
    """Compute signal counts and rates by first due month and product, with subtotals and a total.

    Each rate's denominator is the number of rows with a non-null result for that signal.
    """
    grain_cols = _GROUPING_SETS["month_product"]
    tested_counts = [F.count(signal).alias(f"{signal}_tested") for signal in SIGNALS]
    base_counts = mart.groupBy(grain_cols).agg(
        F.count("*").alias("loans"), *signal_counts(), *tested_counts
    )
    count_cols = base_counts.columns[len(grain_cols) :]
    grouping_keys = [
        F.struct(
            F.lit(level).alias("level"),
            *(
                (F.col(name) if name in group_cols else F.lit(None)).alias(name)
                for name in grain_cols
            ),
        )
        for level, group_cols in _GROUPING_SETS.items()
    ]
    # Native grouping sets would omit the grand total row for an empty mart.
    empty_total = mart.sparkSession.range(0, 1, numPartitions=1).select(
        F.lit("all").alias("level")
    )
    return (
        base_counts.select(F.inline(F.array(*grouping_keys)), *count_cols)
        .unionByName(empty_total, allowMissingColumns=True)
        .groupBy("level", *grain_cols)
        .agg(*(sum_or_zero(name).alias(name) for name in count_cols))
        .withColumns({f"{s}_rate": ratio(f"{s}_loans", f"{s}_tested") for s in SIGNALS})
        .drop(*(f"{signal}_tested" for signal in SIGNALS))
    )


def signals_by_month(results: Mapping[str, DataFrame]) -> DataFrame:
    """Count tested and flagged holdings per signal and report month, plus flagged year to date.

    Args:
        results: Each signal's result table, keyed by the name of its flag column.
    """
    flags = {
        signal: df.select(
            *MONTH_COLUMNS, *HOLDING_KEYS, is_raised(signal).alias("flagged")
        )
        for signal, df in results.items()
    }
    ytd_window = Window.partitionBy("signal", "report_year").orderBy("report_month")
    return (
        union_with_label(flags, "signal")
        .filter(all_not_null("report_year"))
        .groupBy("signal", *MONTH_COLUMNS, *HOLDING_KEYS)
        .agg(F.bool_or("flagged").alias("flagged"))
        .groupBy("signal", *MONTH_COLUMNS)
        .agg(F.count("*").alias("loans"), F.count_if("flagged").alias("flagged_loans"))
        .withColumn("flagged_year_to_date", F.sum("flagged_loans").over(ytd_window))
    )


def signal_overlap(mart: DataFrame) -> DataFrame:
    """Aggregate loans, customers and balance for each combination of flags and risk class."""
    combinations = materialize(
        mart.groupBy(*SIGNALS, "risk_class").agg(
            F.count("*").alias("loans"),
            F.count_distinct("customer_id").alias("customers"),
            sum_or_zero("balance").alias("total_balance"),
        )
    )
    total_loans = combinations.agg(F.sum("loans")).scalar()
    return combinations.withColumn("loan_share", ratio("loans", total_loans))


def class_migration(previous_mart: DataFrame, current_mart: DataFrame) -> DataFrame:
    """Count the holdings in each risk class transition between two marts."""

    def select_risk_classes(mart: DataFrame, output_col: str) -> DataFrame:
        risk_class = F.coalesce("risk_class", F.lit("unclassified"))
        return mart.filter(all_not_null(*HOLDING_KEYS)).select(
            *HOLDING_KEYS, risk_class.alias(output_col)
        )

    return (
        select_risk_classes(previous_mart, "old_class")
        .join(select_risk_classes(current_mart, "new_class"), HOLDING_KEYS, "full")
        .fillna("absent")
        .groupBy("old_class", "new_class")
        .agg(F.count("*").alias("loans"))
        .withColumn(
            "share",
            ratio("loans", F.sum("loans").over(Window.partitionBy("old_class"))),
        )
    )
