"""Prune non-matching rows before a shuffle using a fixed-size Bloom filter."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Number of 64-bit words in the bitmap. This bounds the broadcast size regardless of key count.
BLOOM_FILTER_WORDS = 1 << 21


def mark_bloom_filter_matches(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add `may_match`, true for all rows whose `keys` are in `lookup` and a few false positives.

    Matching is null-safe, and key types must be the same on both sides. The false positive rate is
    about 1 in 134 per million lookup keys, so the filter is useful up to roughly 100 million keys.
    """
    key_hash = F.xxhash64(*keys)
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(BLOOM_FILTER_WORDS))
    mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = lookup.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    return (
        df.join(F.broadcast(bitmap), word_index == F.col("_word"), "left")
        .withColumn("may_match", F.coalesce("_bits", F.lit(0)).bitwiseAND(mask) != 0)
        .drop("_word", "_bits")
    )


def possible_matches(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep the rows that `mark_bloom_filter_matches` flags as possible matches."""
    return (
        mark_bloom_filter_matches(df, lookup, keys)
        .filter("may_match")
        .drop("may_match")
    )
