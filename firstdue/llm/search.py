"""Exact top-k inner-product search with block-max pruning.

Id ranges are hash-partitioned into segments of bounded size. Each segment is split into blocks of
adjacent ids, each with a forward index and per-term maxima and minima. A query computes an upper
bound per block from those extrema, scores blocks in descending order of bound, and stops when the
next bound is below its k-th score (Mallia, Suel and Tonellotto, "Faster Learned Sparse Retrieval
with Block-Max Pruning", 2024). Each (query batch, segment) pair forms a tile. A tile's queries are
processed in waves, each query following its own block order, so that one matrix product scores a
block for all queries in the wave that need it. Each tile emits at most k results per query.

Bounds are tight for sparse vectors and when ids are clustered by content. For dense vectors in
random order few blocks are pruned, but the result is still exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firstdue.llm.arrays import (
    iter_rows,
    iter_run_bounds,
    compress_ints,
    positions_in_runs,
    decompress_ints,
)
from firstdue.llm.runtime import working_space
from firstdue.operators.rows import top_n_per_key
from firstdue.sources.scratch import materialize

RANGES_PER_SEGMENT = 64
# Maximum number of blocks a query scores before its k-th score is updated. Bounds memory per tile.
MAX_WAVE_SIZE = 64

_INT64_LIMITS = np.iinfo(np.int64)
_PART_SCHEMA = (
    "part long, ids binary, width long, forward binary, maxima binary, minima binary"
)


@dataclass(frozen=True)
class SearchLayout:
    """Number of vectors per block, vectors per segment and queries per tile."""

    block_size: int = 16
    segment_size: int = 8192
    batch_size: int = 4096


def quantize(embedding: Column | str, scale: int = 256) -> Column:
    """Multiply each component by `scale` and floor it. Return null if any is null or non-finite."""
    all_finite = F.forall(embedding, lambda x: F.abs(x) < float("inf"))
    return F.when(
        all_finite, F.transform(embedding, lambda x: F.floor(x.cast("double") * scale))
    )


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    layout: SearchLayout = SearchLayout(),
) -> DataFrame:
    """Return the `rank`, `vec_id` and `score` of the top `k` vectors for each `query_id`.

    Both inputs need a `vec_id` and an integer `vector`; other columns are ignored. Self-matches
    are excluded, ties go to the smaller id, and a query returns fewer than `k` rows if there are
    too few candidates. Rows with a null id, vector or component are dropped. Rows are deduplicated
    by id, keeping the greatest vector. Shorter vectors are zero-padded. Scores are exact, but
    clamped to the int64 range. An empty input gives an empty result.
    """
    with working_space(vectors.sparkSession) as result_folder:
        segments, segment_count = _partition_vectors(
            vectors, layout.segment_size, layout.block_size
        )
        batches, batch_count = _partition_vectors(
            queries, layout.batch_size, layout.block_size
        )

        def replicate(count: int) -> Column:
            return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1)))

        record = F.struct("*")
        index_df = segments.select("part", replicate(batch_count), record).toDF(
            "row", "column", "segment"
        )
        query_df = batches.select("part", replicate(segment_count), record).toDF(
            "column", "row", "batch"
        )
        # Tiles are small but compute-heavy, so fix the partition count to prevent AQE coalescing.
        num_tasks = min(
            segment_count * batch_count, 8 * max(segment_count, batch_count)
        )
        index_df, query_df = (
            df.repartition(num_tasks, "row", "column") for df in (index_df, query_df)
        )
        candidates = index_df.join(query_df, ["row", "column"]).mapInArrow(
            partial(_search_tiles, k), "query_id long, vec_id long, score long"
        )
        top_k = top_n_per_key(candidates, ["query_id"], [F.desc("score"), "vec_id"], k)
        rank = F.col("place").alias("rank")
        return result_folder.store(top_k.select("query_id", rank, "vec_id", "score"))


class Hits(NamedTuple):
    """Search hits as parallel arrays of query indices (`asked`), vector ids and scores."""

    asked: np.ndarray
    ids: np.ndarray
    scores: np.ndarray

    def select(self, indexer: np.ndarray) -> Hits:
        """Return the hits selected by a boolean mask or an index array."""
        return Hits(*(values[indexer] for values in self))


class _TopKHits:
    """Running top `k` hits per query, sorted by query and then by descending score."""

    def __init__(self, num_queries: int, k: int) -> None:
        self.hits = Hits(*np.zeros((3, 0), np.int64))
        self._k = k
        self.last_scores = np.full(num_queries, _INT64_LIMITS.min)
        self._last_ids = np.full(num_queries, _INT64_LIMITS.max)

    def admits(self, hits: Hits) -> np.ndarray:
        """Return a mask of hits ranked at or above their query's k-th hit, by score and then id."""
        thresholds = self.last_scores[hits.asked]
        wins_tie = (hits.scores == thresholds) & (
            hits.ids <= self._last_ids[hits.asked]
        )
        return (hits.scores > thresholds) | wins_tie

    def add(self, new_hits: Hits) -> None:
        """Merge in new hits, keeping the top `k` per query."""
        hits = Hits(*map(np.concatenate, zip(self.hits, new_hits)))
        order = np.lexsort((hits.ids, ~hits.scores, hits.asked))
        ranks = positions_in_runs(np.bincount(hits.asked))
        self.hits = hits.select(order[ranks < self._k])
        kth = hits.select(order[ranks == self._k - 1])
        self.last_scores[kth.asked], self._last_ids[kth.asked] = kth.scores, kth.ids


class BlockIndex:
    """Block-max index of one segment, for query components of magnitude up to `max_query_abs`."""

    def __init__(self, part: dict[str, Any], max_query_abs: int) -> None:
        ids = decompress_ints(part["ids"], np.int64)
        forward = _unpack_matrix(part, "forward")
        bound = max_query_abs * _max_abs(forward) * part["width"]
        # Floats are fast, and exact as long as every partial sum fits in the mantissa.
        self._type = (
            np.float32 if bound < 2**24 else np.float64 if bound < 2**53 else object
        )
        self._maxima = _unpack_matrix(part, "maxima").astype(self._type)
        self._minima = _unpack_matrix(part, "minima").astype(self._type)
        num_blocks = len(self._maxima)
        self._forward = forward.astype(self._type).reshape(
            num_blocks, -1, part["width"]
        )
        self._ids = np.resize(ids, len(forward)).reshape(num_blocks, -1)
        self._is_real = (np.arange(len(forward)) < len(ids)).reshape(num_blocks, -1)
        self.blocks_scored = 0

    def top(self, queries: np.ndarray, k: int, query_ids: np.ndarray) -> Hits:
        """Return the top `k` vectors for each row of `queries`, excluding self-matches."""
        width = self._forward.shape[2]
        queries = np.pad(queries, ((0, 0), (0, width)))[:, :width].astype(self._type)
        bounds = (
            queries.clip(min=0) @ self._maxima.T + queries.clip(max=0) @ self._minima.T
        )
        bounds = _as_long(bounds)
        query_idx = np.arange(len(queries))[:, None]
        pending = np.argsort(~bounds, kind="stable")
        wave_size = 1
        top_k = _TopKHits(len(queries), k)
        while True:
            wave = pending[:, :wave_size]
            pending = pending[:, wave_size:]
            # A block's best case is its smallest id reaching the bound, so ties can be pruned too.
            to_score = top_k.admits(
                Hits(query_idx, self._ids[wave, 0], bounds[query_idx, wave])
            )
            if not to_score.any():
                return top_k.hits
            hits = self._score(
                queries, np.nonzero(to_score)[0], wave[to_score], top_k.last_scores
            )
            top_k.add(
                hits.select(top_k.admits(hits) & (hits.ids != query_ids[hits.asked]))
            )
            wave_size = min(2 * wave_size, MAX_WAVE_SIZE)

    def _score(
        self,
        queries: np.ndarray,
        query_idx: np.ndarray,
        blocks: np.ndarray,
        thresholds: np.ndarray,
    ) -> Hits:
        """Score (query, block) pairs and return the hits that meet their query's threshold."""
        self.blocks_scored += len(blocks)
        order = np.argsort(blocks)
        query_idx = query_idx[order]
        blocks = blocks[order]
        scores = np.empty((len(blocks), self._ids.shape[1]), np.int64)
        for start, end in iter_run_bounds(blocks):
            products = (
                queries.take(query_idx[start:end], axis=0)
                @ self._forward[blocks[start]].T
            )
            scores[start:end] = _as_long(products)
        pairs, slots = np.divmod(
            np.flatnonzero(scores >= thresholds[query_idx, None]), scores.shape[1]
        )
        hits = Hits(
            query_idx[pairs], self._ids[blocks[pairs], slots], scores[pairs, slots]
        )
        return hits.select(self._is_real[blocks[pairs], slots])


def build_index_part(block_size: int, table: pa.Table) -> pa.Table:
    """Pack vectors into one row, sorted by id and padded to full blocks, with per-block extrema."""
    table = table.sort_by("vec_id")
    vectors = table["vector"].combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    width = max(1, int(lengths.max()))
    forward = np.zeros((len(table), width), np.int64)
    forward[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy()
    forward = np.pad(forward, ((0, -len(table) % block_size), (0, 0)), "edge")
    blocks = forward.reshape(-1, block_size, width)
    return pa.table(
        {
            "part": table["part"][:1],
            "ids": [compress_ints(table["vec_id"].to_numpy())],
            "width": [width],
            "forward": [compress_ints(forward)],
            "maxima": [compress_ints(blocks.max(axis=1))],
            "minima": [compress_ints(blocks.min(axis=1))],
        }
    )


def _partition_vectors(
    df: DataFrame, part_size: int, block_size: int
) -> tuple[DataFrame, int]:
    """Index the valid vectors in parts of about `part_size`. Return the parts and their count."""
    is_valid = F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    df = materialize(
        df.filter(is_valid)
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.max(F.col("vector").cast("array<long>")).alias("vector"))
    )
    num_parts = max(1, ceil(df.count() / part_size))
    id_range = F.call_function(
        "div", F.col("vec_id"), F.lit(ceil(part_size / RANGES_PER_SEGMENT))
    )
    grouped = df.withColumn(
        "part", F.pmod(F.xxhash64(id_range), F.lit(num_parts))
    ).groupBy("part")
    return (
        materialize(
            grouped.applyInArrow(
                lambda part: build_index_part(block_size, part), _PART_SCHEMA
            )
        ),
        num_parts,
    )


def _search_tiles(
    k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for tile in iter_rows(batches):
        query_ids = decompress_ints(tile["batch"]["ids"], np.int64)
        queries = _unpack_matrix(tile["batch"], "forward")[: len(query_ids)]
        index = BlockIndex(tile["segment"], _max_abs(queries))
        query_idx, ids, scores = index.top(queries, k, query_ids)
        yield pa.record_batch(
            {"query_id": query_ids[query_idx], "vec_id": ids, "score": scores}
        )


def _unpack_matrix(part: dict[str, Any], name: str) -> np.ndarray:
    return decompress_ints(part[name], np.int64).reshape(-1, part["width"])


def _max_abs(values: np.ndarray) -> int:
    return max(int(values.max()), -int(values.min()))


def _as_long(values: np.ndarray) -> np.ndarray:
    clamped = (
        values.clip(_INT64_LIMITS.min, _INT64_LIMITS.max)
        if values.dtype == object
        else values
    )
    return clamped.astype(np.int64)
