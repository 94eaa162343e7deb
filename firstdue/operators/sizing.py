"""Scale shuffle partition counts with input size to keep per-task memory bounded.

Intended for steps that retain nearly every row. Spark sizes tasks by compressed bytes, but narrow
rows need about ten times that much memory in an aggregation or sort.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame

from firstdue.session import get_shuffle_partitions

BYTES_PER_TASK = 4 * 2**20

# Maximum tasks per shuffle, unless the session's shuffle partition setting is higher.
MAX_TASKS = 10_000


def estimate_task_count(df: DataFrame) -> int:
    """Estimate one task per `BYTES_PER_TASK` of source data, or return 1 if the size is unknown.

    If more than one task is needed, the count is raised as necessary to keep the cores busy.
    """
    spark = df.sparkSession
    unknown_size = spark._jsparkSession.sessionState().conf().defaultSizeInBytes()
    sources = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = [
        int(str(sources.apply(i).stats().sizeInBytes())) for i in range(sources.size())
    ]
    required_tasks = ceil(
        sum(size for size in sizes if size < unknown_size) / BYTES_PER_TASK
    )
    if required_tasks <= 1:
        return 1
    default_tasks = get_shuffle_partitions(spark)
    min_tasks = min(default_tasks, spark.sparkContext.defaultParallelism)
    max_tasks = max(default_tasks, MAX_TASKS)
    return min(max(required_tasks, min_tasks), max_tasks)


def repartition_by_size(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition into `estimate_task_count` partitions for an aggregation or window on `keys`.

    This replaces the downstream step's own shuffle. Small inputs are returned unchanged.
    """
    num_partitions = estimate_task_count(df)
    return df.repartition(num_partitions, *keys) if num_partitions > 1 else df
