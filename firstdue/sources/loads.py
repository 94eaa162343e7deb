"""Split a stored table into incremental loads by arrival date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firstdue.functions.dates import conform_date
from firstdue.functions.flags import indicator


def assign_load_number(df: DataFrame, arrival_col: str, num_loads: int) -> Column:
    """Return a zero-based load number that buckets rows by arrival date into similar-sized loads.

    Rows with a null arrival time are assigned to load 0.
    """
    arrival_day = F.unix_date(conform_date(arrival_col))
    quantiles = [i / num_loads for i in range(1, num_loads)]
    boundaries = (
        quantiles
        and df.select(F.percentile_approx(arrival_day, quantiles, 100)).first()[0]
    )
    return sum(
        (indicator(arrival_day > boundary) for boundary in boundaries or []), F.lit(0)
    )


def split_into_loads(
    df: DataFrame, arrival_col: str, num_loads: int
) -> list[DataFrame]:
    """Return one DataFrame of unmodified rows per load, as defined by `assign_load_number`."""
    load_number = assign_load_number(df, arrival_col, num_loads)
    return [df.filter(load_number == i) for i in range(num_loads)]
