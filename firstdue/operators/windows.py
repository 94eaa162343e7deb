"""Range join between observations and the payment windows that contain them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firstdue.functions.columns import ColumnOrName, all_not_null
from firstdue.functions.dates import days_since, due_date_offset
from firstdue.operators.skew import NO_KNOWN_HOT_KEYS, HotKeys, skew_aware_join


def window_join(
    observations: DataFrame,
    windows: DataFrame,
    keys: Sequence[str],
    start_col: str,
    window_days: int,
    hot_keys: HotKeys = NO_KNOWN_HOT_KEYS,
) -> DataFrame:
    """Join each observation to every distinct window that has the same key and contains its date.

    A window runs from `start_col` through `window_days` later, inclusive. The result has the
    columns of both sides plus `day_offset`, the number of days from `start_col` to `obs_date`.

    Dates are grouped into bins as long as a window, and the bin is part of the join key. A window
    overlaps at most two bins, so an observation is compared only with windows that start near it,
    no matter how many windows its key has.
    """

    def bin_date(date_col: ColumnOrName) -> Column:
        return F.floor(F.unix_date(date_col) / (window_days + 1))

    bins = F.sequence(
        bin_date(start_col), bin_date(due_date_offset(start_col, window_days))
    )
    binned_windows = (
        windows.filter(all_not_null(*keys, start_col))
        .distinct()
        .withColumn("_period", F.explode(bins))
    )
    binned_observations = observations.withColumn("_period", bin_date("obs_date"))
    return (
        skew_aware_join(
            binned_observations, binned_windows, [*keys, "_period"], hot=hot_keys
        )
        .withColumn("day_offset", days_since("obs_date", start_col))
        .filter(F.col("day_offset").between(0, window_days))
        .drop("_period")
    )
