"""Compute global ranks without moving all rows to a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firstdue.operators.skew import HotKeys, sample_keys, skew_aware_join
from firstdue.sources.scratch import materialize


def rank_descending(
    df: DataFrame, score_cols: Sequence[str], rank_col: str
) -> DataFrame:
    """Add a 1-based descending rank by the non-null `score_cols`. Ties share a rank and leave gaps.

    Rows are counted per distinct score, then the scores are range-partitioned and ranked in
    parallel. Only the row count of each range is collected, to compute its starting rank.

    `df` is scanned several times, so it should be materialized.
    """
    order_by = [F.desc(score_col) for score_col in score_cols]
    tie_counts = (
        df.groupBy(*score_cols)
        .agg(F.count("*").alias("tied"))
        .repartitionByRange(*order_by)
    )
    # Range boundaries are sampled, so materialize the ranges to keep both reads consistent.
    ranges = materialize(tie_counts.withColumn("range", F.spark_partition_id()))
    sizes = dict(ranges.groupBy("range").sum("tied").collect())
    start_ranks = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=1
    )
    offset = F.sum("tied").over(Window.partitionBy("range").orderBy(*order_by)) - F.col(
        "tied"
    )
    ranks = ranges.select(
        *score_cols, (F.get(F.lit(list(start_ranks)), "range") + offset).alias(rank_col)
    )
    hot_scores = HotKeys.find(sample_keys(df), score_cols)
    return skew_aware_join(df, ranks, score_cols, hot=hot_scores).select(
        *df.columns, rank_col
    )
