"""DataFrame helpers shared across operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firstdue.operators.skew import (
    NO_KNOWN_HOT_KEYS,
    ROWS_PER_PIECE,
    HotKeys,
    sample_keys,
    skew_aware_join,
)

BROADCAST_BYTES = 32 << 20
ROWS_PER_PARTIAL_SUM = 20_000
PARTIAL_SUMS_PER_TASK = 16

_HASH_RANGE = 1 << 48


def bind_once(value: Column, fn: Callable[[Column], Column]) -> Column:
    """Return `fn(value)`, evaluating `value` once per row even if `fn` references it in a loop."""
    return F.transform(F.array(value), lambda x: fn(x))[0]


def apply_text_updates(updates_df: DataFrame) -> DataFrame:
    """Flatten the `row` struct, updating `text` and `n_chars` where the new `text` is not null."""
    row = F.col("row").withField("text", F.coalesce("text", "row.text"))
    for field in updates_df.schema["row"].dataType:
        if field.name == "n_chars":
            length = F.length("text").cast(field.dataType)
            row = row.withField("n_chars", F.coalesce(length, "row.n_chars"))
    return updates_df.select(F.inline(F.array(row)))


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    counted: DataFrame | None = None,
) -> DataFrame:
    """Shuffle-join `df` with `lookup_df`, salting join keys skewed by row count or byte size.

    Args:
        counted: A DataFrame with the same join keys as `df` that is cheaper to scan for hot keys.
    """
    counted = (df if counted is None else counted).select(*keys)
    may_be_skewed = counted.count() > ROWS_PER_PIECE
    hot_keys = (
        HotKeys.find(sample_keys(counted), keys) if may_be_skewed else NO_KNOWN_HOT_KEYS
    )
    return skew_aware_join(df, lookup_df, keys, how, hot_keys or NO_KNOWN_HOT_KEYS)


def broadcast_or_salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Broadcast-join a materialized `lookup_df` if its measured size is small, else use salting."""
    lookup_bytes = lookup_df.agg(
        F.sum(F.octet_length(F.struct("*").cast("string")) + 32)
    ).first()[0]
    if (lookup_bytes or 0) <= BROADCAST_BYTES:
        return df.join(F.broadcast(lookup_df), list(keys), how)
    return salted_join(df, lookup_df, keys, how)


def hash_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to `max_rows` distinct rows by content hash, independent of partitioning."""
    row_hash = F.pmod(F.xxhash64(*df.columns), F.lit(_HASH_RANGE))
    fraction = min(1.0, 2 * max_rows / max(df.count(), 1))
    return (
        df.filter(row_hash < ceil(fraction * _HASH_RANGE))
        .distinct()
        .orderBy(row_hash)
        .limit(max_rows)
    )


def sum_over_partitions(
    df: DataFrame,
    map_fn: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Map each batch of a materialized `df` to an array of the given `shape` and sum the arrays.

    Each partition sums its own batches, and the partial sums are merged by tree aggregation.
    """

    def make_aggregator(batch_fn: Callable[[pa.RecordBatch], np.ndarray]) -> Callable:
        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            total = sum(map(batch_fn, batches), np.zeros(shape))
            yield pa.record_batch({"total": [total.tobytes()]})

        return sum_partition

    def merge_sums(partial_sums: pa.RecordBatch | pa.Table) -> np.ndarray:
        arrays = (
            np.frombuffer(total.as_py()).reshape(shape)
            for total in partial_sums["total"]
        )
        return sum(arrays, np.zeros(shape))

    num_partitions = max(1, ceil(df.count() / ROWS_PER_PARTIAL_SUM))
    sums_df = df.repartition(num_partitions).mapInArrow(
        make_aggregator(map_fn), "total binary"
    )
    while num_partitions > PARTIAL_SUMS_PER_TASK:
        num_partitions = ceil(num_partitions / PARTIAL_SUMS_PER_TASK)
        sums_df = sums_df.repartition(num_partitions).mapInArrow(
            make_aggregator(merge_sums), "total binary"
        )
    return merge_sums(sums_df.toArrow())
