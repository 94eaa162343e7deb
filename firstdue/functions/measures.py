"""Aggregates and ratios shared across reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from firstdue.functions.columns import ColumnOrName, as_column
from firstdue.functions.flags import SIGNALS, is_raised


def sum_or_zero(values: ColumnOrName) -> Column:
    """Return the exact sum of non-null values, or 0 for an empty or all-null group."""
    return F.coalesce(F.sum(values), F.lit(0))


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return `numerator / denominator` as a double, or null if `denominator` is 0."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def signal_counts() -> list[Column]:
    """Count the flagged rows for each signal, aliased as `<signal>_loans`."""
    return [
        F.count_if(is_raised(signal)).alias(f"{signal}_loans") for signal in SIGNALS
    ]
