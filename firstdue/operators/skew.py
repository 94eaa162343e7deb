"""Skew-aware joins and row replication that stay parallel when one key dominates the data.

Most steps aggregate before joining, which is enough to handle hot keys. These helpers are for
steps that must preserve every row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from firstdue.functions.columns import all_not_null
from firstdue.operators.rows import create_literal_df
from firstdue.session import get_shuffle_partitions

SAMPLE_SHARE = 0.01
ROWS_PER_PIECE = 20_000
PIECES_PER_TASK = 32


def sample_keys(df: DataFrame) -> DataFrame:
    """Sample rows for `HotKeys` detection. The sample affects only partitioning, not results."""
    return df.sample(SAMPLE_SHARE, seed=0)


@dataclass(frozen=True)
class HotKeys:
    """Keys with too many rows for a single salt bucket. Falsy if there are none.

    A bucket holds `1 / PIECES_PER_TASK` of a task's share of rows, and at least `ROWS_PER_PIECE`.
    The task count therefore bounds the number of hot keys, regardless of table size.

    Adaptive query execution also splits large partitions, but it uses compressed size and so
    misses skew caused by duplicate rows. These keys are detected by row count instead.

    Attributes:
        columns: The key columns. Empty if no rows were counted.
        pieces: The number of salt buckets for each hot key, indexed by key hash.
        many_unknown: Whether rows with a null key, which never match, exceed one bucket.
    """

    columns: Sequence[str] = ()
    pieces: Mapping[int, int] = field(default_factory=dict)
    many_unknown: bool = True

    @classmethod
    def find(cls, sample: DataFrame, columns: Sequence[str]) -> HotKeys:
        """Detect hot keys in a sample from `sample_keys`."""
        return cls.find_each(sample, [columns])[0]

    @classmethod
    def find_each(
        cls, sample: DataFrame, keys: Sequence[Sequence[str]]
    ) -> list[HotKeys]:
        """Detect hot values for several keys in a single pass over a sample from `sample_keys`."""
        num_partitions = get_shuffle_partitions(sample.sparkSession)
        hashes = [
            F.when(all_not_null(*columns), F.xxhash64(*columns)) for columns in keys
        ]
        min_bucket_size = SAMPLE_SHARE * ROWS_PER_PIECE
        # The constant key gives the total row count. The limit is safe: hot keys can't outnumber buckets.
        top_counts = (
            sample.select(F.posexplode(F.array(*hashes, F.lit(0))))
            .groupBy("pos", "col")
            .count()
            .filter(F.col("count") > min_bucket_size)
            .orderBy(F.desc("count"))
            .take(1 + len(keys) * num_partitions * PIECES_PER_TASK)
        )
        total_rows = max((count for *_, count in top_counts), default=0)
        bucket_size = max(
            total_rows / (num_partitions * PIECES_PER_TASK), min_bucket_size
        )
        bucket_counts: list[dict[int | None, int]] = [{} for _ in keys]
        for index, key_hash, count in top_counts:
            if index < len(keys) and count > bucket_size:
                bucket_counts[index][key_hash] = min(
                    ceil(count / bucket_size), num_partitions
                )
        null_skew_flags = [counts.pop(None, 0) > 0 for counts in bucket_counts]
        return [cls(*fields) for fields in zip(keys, bucket_counts, null_skew_flags)]

    def __bool__(self) -> bool:
        return bool(self.pieces)

    def with_pieces(self, df: DataFrame) -> DataFrame:
        """Add `_pieces`, the salt bucket count for each row's key (1 unless the key is hot)."""
        hot_df = create_literal_df(
            df.sparkSession, self.pieces.items(), "_hot bigint, _pieces int"
        )
        return (
            df.join(
                F.broadcast(hot_df), F.xxhash64(*self.columns) == F.col("_hot"), "left"
            )
            .withColumn("_pieces", F.coalesce("_pieces", F.lit(1)))
            .drop("_hot")
        )


NO_KNOWN_HOT_KEYS = HotKeys()


def skew_aware_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot: HotKeys = NO_KNOWN_HOT_KEYS,
) -> DataFrame:
    """Join a possibly skewed `df` to a `lookup` with few rows per key, salting hot keys.

    If detection ran and found no hot keys, this is a plain join. Otherwise both sides get a hash of
    the keys, `_route`, as an extra join key. The same rows match, and:

    * `_route` is salted for `hot` keys. The salt depends on row content and source partition ID,
      so it is stable across task retries. Lookup rows are replicated for every salt value.
    * Rows with a null key, which can't match, stay distributed by source partition.
    * The join gets its own shuffles, which Spark requires to split a skewed partition. It won't
      split one when the join shares its partitioning with an aggregation on the same keys.

    Args:
        keys: Join columns present on both sides. Lookup keys are cast to their types in `df`.
        how: Any join type that does not keep the unmatched rows of `lookup`.
        hot: Hot values of `keys`, or of a subset of those columns.
    """
    df_types = dict(df.dtypes)
    lookup_types = dict(lookup.dtypes)
    casts = {
        key: F.col(key).try_cast(df_types[key])
        for key in keys
        if df_types[key] != lookup_types[key]
    }
    if casts:
        lookup = lookup.withColumns(casts)
    salt_null_keys = hot.many_unknown and how not in ("inner", "left_semi")
    if hot.columns and not hot and not salt_null_keys:
        return df.join(lookup, list(keys), how)
    if how in ("inner", "left_semi"):
        df = df.filter(all_not_null(*keys))
    lookup = lookup.filter(all_not_null(*keys))
    routing_key = F.hash(*keys)
    if hot:
        atomic_cols = [
            column.name
            for column in df.schema
            if isinstance(column.dataType, AtomicType)
        ]
        salt = F.pmod(
            F.hash(*atomic_cols).cast("bigint") + F.spark_partition_id(), "_pieces"
        )
        all_salts = F.explode(F.sequence(F.lit(0), F.col("_pieces") - 1))
        df = hot.with_pieces(df).withColumn("_salt", salt.cast("int"))
        lookup = hot.with_pieces(lookup).withColumn("_salt", all_salts)
        routing_key = routing_key.bitwiseXOR(F.col("_salt"))
    lookup = lookup.withColumn("_route", routing_key)
    if salt_null_keys:
        routing_key = F.when(all_not_null(*keys), routing_key).otherwise(
            F.spark_partition_id()
        )
    return (
        df.withColumn("_route", routing_key)
        .join(lookup, [*keys, "_route"], how)
        .drop("_route", "_salt", "_pieces")
    )


def replicate_rows(df: DataFrame, count_col: str, spread: bool) -> DataFrame:
    """Repeat each row by its positive `count_col` value, adding a 1-based `copy` index.

    This reverses a count of duplicate rows. Large counts are split into chunks to bound memory
    use. If `spread` is set, the chunks are repartitioned across tasks.
    """
    count = F.col(count_col)
    chunk_start = F.col("_first")
    start_indices = F.sequence(F.lit(1), count, F.lit(ROWS_PER_PIECE))
    chunks = df.withColumn("_first", F.explode(start_indices))
    if spread:
        num_partitions = get_shuffle_partitions(df.sparkSession)
        chunks = chunks.withColumn("_origin", F.spark_partition_id())
        chunks = chunks.repartition(num_partitions, *chunks.columns).drop("_origin")
    copy_indices = F.sequence(
        chunk_start, F.least(chunk_start + (ROWS_PER_PIECE - 1), count)
    )
    return chunks.withColumn("copy", F.explode(copy_indices)).drop("_first", count_col)
