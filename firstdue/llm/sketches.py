"""Mergeable quantile sketches as plain rows, in built-in functions alone.

A sketch counts values in buckets of logarithmic width (Masson, Rim and Lee, "DDSketch", 2019).
Sketches merge by adding their counts, so the result does not depend on partitioning or order, and
the buckets of one large group are merged by different tasks. A sketch has at most a few thousand
buckets, however many values it holds.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import chain
from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.005
MIN_VALUE = 1e-4

_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def build_sketches(
    rows: DataFrame, keys: Sequence[str], measures: Mapping[str, Column]
) -> DataFrame:
    """Per key and `measure`, the `count` of values in each `bucket`. None may be null."""
    named = F.create_map(
        *chain.from_iterable((F.lit(n), value) for n, value in measures.items())
    )
    bucket = F.ceil(
        F.log(F.greatest("value", F.lit(MIN_VALUE))) / log(_BUCKET_GROWTH_FACTOR)
    )
    values = rows.select(*keys, F.explode(named).alias("measure", "value"))
    return values.groupBy(*keys, "measure", bucket.alias("bucket")).count()


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], ranks: Sequence[float]
) -> DataFrame:
    """Merge all sketches of each key, into their `size` and a map of each measure's `quantiles`.

    A quantile is off by at most `RELATIVE_ERROR`, and is never below about `SMALLEST_VALUE`.
    """
    of_measure = Window.partitionBy(*keys, "measure")
    so_far, size = (
        F.sum("count").over(w) for w in (of_measure.orderBy("bucket"), of_measure)
    )
    value = 2 * F.pow(_BUCKET_GROWTH_FACTOR, "bucket") / (_BUCKET_GROWTH_FACTOR + 1)
    at_ranks = F.array(*(F.min(F.when(F.col("rank") >= rank, value)) for rank in ranks))
    by_measure = F.map_from_entries(F.collect_list(F.struct("measure", "values")))
    return (
        sketches.groupBy(*keys, "measure", "bucket")
        .agg(F.sum("count").alias("count"))
        .withColumn("rank", so_far / size)
        .groupBy(*keys, "measure")
        .agg(F.sum("count").alias("size"), at_ranks.alias("values"))
        .groupBy(*keys)
        .agg(F.max("size").alias("size"), by_measure.alias("quantiles"))
    )
