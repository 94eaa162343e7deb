"""Shared types, keys and helpers for column expressions."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# A holding is a (loan, customer) pair, the composite key of most tables.
HOLDING_KEYS = ["loan_id", "customer_id"]


def as_column(col: ColumnOrName) -> Column:
    """Convert a column name to a `Column`, or return a `Column` unchanged."""
    return F.col(col) if isinstance(col, str) else col


def all_not_null(*col_names: str) -> Column:
    """Check that all columns are non-null. Unlike `dropna`, this is pushed down to Parquet."""
    return reduce(and_, (F.col(name).isNotNull() for name in col_names))


def clamp(col: Column, lower: float, upper: float) -> Column:
    """Clamp a column to the range [`lower`, `upper`], preserving nulls."""
    return F.when(col < lower, lower).when(col > upper, upper).otherwise(col)


def evaluate_once(expr: Column) -> Column:
    """Wrap an expression so it is evaluated only once per row. Use directly in a `select`.

    Spark inlines an expression into every filter that references it, such as the null check before
    a join. Wrapping it in a generator acts as an optimization barrier.
    """
    return F.explode(F.array(expr))
