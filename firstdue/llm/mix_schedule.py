"""Assign source blocks to the slots of a data mix. Each shard computes its slots independently.

Per-source counts are multinomial samples from each source's remaining block quota, so the totals
match the quotas exactly. The shard range is bisected recursively with one seeded sample per split.
A shard replays only the samples on its own path to get the block counts of all preceding shards.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from firstdue.llm.arrays import positions_in_runs, mix64
from firstdue.llm.runtime import prepare_workers

FEISTEL_ROUNDS = 6

_SLOT_SCHEMA = (
    "shard long, slot long, source_index long, epoch long, block long, length long"
)


class Schedule:
    """Slot assignments that sample `quotas` words from sources containing `sizes` words."""

    def __init__(
        self,
        sizes: Sequence[int],
        quotas: Sequence[int],
        block_words: int,
        shard_blocks: int,
        seed: int,
    ) -> None:
        self.sizes = np.array(sizes, np.int64)
        self.quotas = np.array(quotas, np.int64)
        self.block_words = block_words
        self.shard_blocks = shard_blocks
        self.seed = seed
        self.blocks = -(-self.sizes // block_words)
        epochs, remainder = np.divmod(self.quotas, np.maximum(self.sizes, 1))
        self.draws = epochs * self.blocks - (-remainder // block_words)
        self.shards = int(-(-self.draws.sum() // shard_blocks))

    def slots(self, spark: SparkSession) -> DataFrame:
        """Return the source `block`, `epoch` and `length` assigned to each `shard` and `slot`."""
        prepare_workers(spark)

        def expand_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from map(self.slots_of, batch["id"].to_pylist())

        return spark.range(self.shards).mapInArrow(expand_shards, _SLOT_SCHEMA)

    def slots_of(self, shard: int) -> pa.RecordBatch:
        """Compute the slot assignments for one shard."""
        offsets, counts = self.source_counts(shard)
        sources = np.repeat(np.arange(len(counts)), counts)
        sizes = self.sizes[sources]
        block_words = self.block_words
        draw_indices = offsets[sources] + positions_in_runs(counts)
        epochs, positions = np.divmod(draw_indices, self.blocks[sources])
        # A source's partial block stays last in every epoch, so position determines word offset.
        is_full = positions < sizes // block_words
        blocks = positions.copy()
        keys = mix64(mix64(sources.astype(np.uint64)) + self.seed) + epochs.astype(
            np.uint64
        )
        blocks[is_full] = permute(
            positions[is_full], sizes[is_full] // block_words, keys[is_full]
        )
        remaining_words = (
            np.minimum(sizes, self.quotas[sources] - epochs * sizes)
            - positions * block_words
        )
        return pa.record_batch(
            {
                "shard": np.full(len(sources), shard),
                "slot": np.random.default_rng([self.seed, shard, shard]).permutation(
                    len(sources)
                ),
                "source_index": sources,
                "epoch": epochs,
                "block": blocks,
                "length": np.minimum(remaining_words, block_words),
            }
        )

    def source_counts(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return per-source block counts for all preceding shards combined and for this shard."""
        low, high = 0, self.shards
        offsets = np.zeros_like(self.draws)
        counts = self.draws
        while high - low > 1:
            middle = (low + high) // 2
            rng = np.random.default_rng([self.seed, low, high])
            left_counts = _sample_multinomial(
                rng, counts, (middle - low) * self.shard_blocks
            )
            if shard < middle:
                high, counts = middle, left_counts
            else:
                low = middle
                offsets = offsets + left_counts
                counts = counts - left_counts
        return offsets, counts


def permute(indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through the pseudorandom permutation of `range(size)` selected by its key.

    Uses a Feistel network over the next power of four, with cycle walking for out-of-range values.
    The permutation is never materialized in memory.
    """
    half_bits = np.ceil(np.log2(np.maximum(sizes, 2)) / 2).astype(np.uint64)
    values = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        bits, key = half_bits[pending], keys[pending]
        mask = (np.uint64(1) << bits) - 1
        left = values[pending] >> bits
        right = values[pending] & mask
        for _ in range(FEISTEL_ROUNDS):
            key = mix64(key)
            left, right = right, left ^ (mix64(key ^ right) & mask)
        values[pending] = left << bits | right
        pending = pending[values[pending] >= sizes[pending]]
    return values.astype(np.int64)


def _sample_multinomial(
    rng: np.random.Generator, quotas: np.ndarray, num_slots: int
) -> np.ndarray:
    """Sample multinomial counts in proportion to `quotas`, resampling slots that exceed a quota.

    When the sample covers a fraction of the total quota, that fraction of its slots is assigned
    deterministically. Otherwise the variances of successive splits would sum to twice that of a
    single sample.
    """
    counts = (quotas * (num_slots / quotas.sum()) ** 2).astype(np.int64)
    while unassigned := num_slots - counts.sum():
        remaining = quotas - counts
        counts += np.minimum(
            rng.multinomial(unassigned, remaining / remaining.sum()), remaining
        )
    return counts
