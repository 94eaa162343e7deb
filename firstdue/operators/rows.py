"""Union, select and sort rows without shuffling an entire group to a single task."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def create_literal_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame of strings and numbers without `createDataFrame`'s Python worker."""
    struct_type = StructType.fromDDL(schema)
    rows_json = json.dumps([dict(zip(struct_type.names, row)) for row in rows])
    return spark.tvf.inline(F.from_json(F.lit(rows_json), ArrayType(struct_type)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames with the same column names, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames like `union_all`, prepending `label_col` with each row's source name."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest `order_by` values per key, with nulls sorting lowest.

    Partial aggregation means each task shuffles only one row per key.
    """
    max_struct = F.max(F.struct(*order_by)).alias("best")
    return df.groupBy(*keys).agg(max_struct).select(*keys, "best.*")


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows per key, with a 1-based row number in `place`.

    Spark applies the limit in each task before the shuffle, so a large group is never fully shuffled.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)


def sort_for_output(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Sort rows globally for writing or delivery.

    Ties are broken by source partition ID, which is stable across task retries. This lets the
    sort split a long run of equal rows across several range partitions.
    """
    partition_id = F.spark_partition_id()
    return (
        df.withColumn("_origin", partition_id)
        .orderBy(*order_by, "_origin")
        .drop("_origin")
    )
