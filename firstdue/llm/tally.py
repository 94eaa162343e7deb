"""Exact corpus-wide counts of hashed keys, returned to the document blocks that contain them.

Each block pre-aggregates its keys, so even a key that appears in every document is shuffled only
once per block. Keys are sent as sorted, compressed arrays to the shard that owns their hash range.
The shard responds with just the totals, in request order. Nothing is broadcast or collected, and
the number of shards scales with the corpus.

A shard's fan-in is limited to one region of blocks. With multiple regions, the regional shards
compute partial sums and aggregate them globally in the same way before responding.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from math import ceil
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firstdue.llm.arrays import (
    iter_rows,
    iter_run_bounds,
    compress_ints,
    decompress_ints,
)
from firstdue.sources.scratch import materialize

KEYS_PER_SHARD = 1_000_000
BLOCKS_PER_REGION = 4096

KeyCounter = Callable[[dict[str, Any]], tuple[np.ndarray, np.ndarray]]

_REQUEST_SCHEMA = "block long, shard long, keys binary, counts binary"
_RESPONSE_SCHEMA = "block long, shard long, totals binary, distinct_keys long"


def materialize_blocks(blocks: DataFrame) -> DataFrame:
    """Assign each row a `block` id and materialize the result to keep ids stable across passes."""
    return materialize(blocks.withColumn("block", F.monotonically_increasing_id()))


def corpus_totals(
    blocks: DataFrame, count_keys: KeyCounter, max_keys: int
) -> DataFrame:
    """Return the corpus-wide `totals` for each `block` that has keys. Decode with `read_totals`.

    The `distinct_keys` column sums to the number of distinct keys with a positive total.

    Args:
        count_keys: Returns a block's distinct uint64 keys in ascending order, and their counts.
        max_keys: Upper bound on the total number of keys emitted across all blocks.
    """
    num_regions = ceil(blocks.count() / BLOCKS_PER_REGION)
    if num_regions <= 1:
        return _aggregate_requests(_requests(blocks, count_keys, max_keys))
    regional_shards = materialize_blocks(
        _requests(blocks, count_keys, max_keys // num_regions)
        .groupBy(F.pmod(F.xxhash64("block"), F.lit(num_regions)), "shard")
        .agg(
            F.collect_list(F.struct("block", "shard", "keys", "counts")).alias(
                "requests"
            )
        )
        .select("requests")
    )
    global_totals = _aggregate_requests(
        _requests(regional_shards, _partial_counts, max_keys)
    )
    return _group_by_block(
        regional_shards.join(global_totals, "block").mapInArrow(
            _distribute_totals, _RESPONSE_SCHEMA
        )
    )


def read_totals(totals: Sequence[bytes] | None) -> np.ndarray:
    """Decode a block's totals, in the same order as its keys."""
    return np.concatenate(
        [np.zeros(0, np.int64), *(decompress_ints(t, np.int64) for t in totals or ())]
    )


class _Shard:
    """Aggregates the requests for one hash range into distinct `keys` and their `sums`."""

    def __init__(self, requests: list[dict[str, Any]]) -> None:
        keys = [
            np.cumsum(decompress_ints(request["keys"], np.uint64))
            for request in requests
        ]
        counts = np.concatenate(
            [decompress_ints(request["counts"], np.uint64) for request in requests]
        )
        self._requests = requests
        self._ends = np.cumsum([len(part) for part in keys])
        self.keys, self._numbers = np.unique(np.concatenate(keys), return_inverse=True)
        self.sums = np.bincount(self._numbers, counts).astype(np.int64)

    def answer(self, totals: np.ndarray, distinct_keys: int) -> pa.RecordBatch:
        """Build one response row per request from `totals`, which must be aligned with `keys`."""
        return pa.record_batch(
            {
                "block": [request["block"] for request in self._requests],
                "shard": [request["shard"] for request in self._requests],
                "totals": [
                    compress_ints(part)
                    for part in np.split(totals[self._numbers], self._ends[:-1])
                ],
                "distinct_keys": [distinct_keys] + [0] * (len(self._requests) - 1),
            }
        )


def _requests(blocks: DataFrame, count_keys: KeyCounter, max_keys: int) -> DataFrame:
    num_shards = max(1, ceil(max_keys / KEYS_PER_SHARD))

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_rows(batches):
            keys, counts = count_keys(block)
            shard_ids = (keys >> 32) * num_shards >> 32
            requests = [
                {
                    "block": block["block"],
                    "shard": int(shard_ids[start]),
                    "keys": compress_ints(
                        np.ediff1d(keys[start:end], to_begin=keys[start])
                    ),
                    "counts": compress_ints(counts[start:end].astype(np.uint64)),
                }
                for start, end in iter_run_bounds(shard_ids)
            ]
            if requests:
                yield pa.RecordBatch.from_pylist(requests)

    return blocks.mapInArrow(build_requests, _REQUEST_SCHEMA)


def _aggregate_requests(requests: DataFrame) -> DataFrame:
    def aggregate_shard(shard_requests: pa.Table) -> pa.Table:
        shard = _Shard(shard_requests.to_pylist())
        return pa.table(shard.answer(shard.sums, int(np.count_nonzero(shard.sums))))

    return _group_by_block(
        requests.groupBy("shard").applyInArrow(aggregate_shard, _RESPONSE_SCHEMA)
    )


def _group_by_block(responses: DataFrame) -> DataFrame:
    ordered_totals = F.sort_array(F.collect_list(F.struct("shard", "totals")))["totals"]
    aggregations = [
        ordered_totals.alias("totals"),
        F.sum("distinct_keys").alias("distinct_keys"),
    ]
    return materialize(responses.groupBy("block").agg(*aggregations))


def _partial_counts(row: dict[str, Any]) -> tuple[np.ndarray, np.ndarray]:
    shard = _Shard(row["requests"])
    return shard.keys, shard.sums


def _distribute_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row in iter_rows(batches):
        yield _Shard(row["requests"]).answer(
            read_totals(row["totals"]), row["distinct_keys"]
        )
