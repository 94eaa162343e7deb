"""Tests that compare block-max search with brute-force scoring."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from firstdue.llm.search import (
    BlockIndex,
    SearchLayout,
    build_index_part,
    quantize,
    top_inner_products,
)
from tests.support.results import collect_sorted_rows


def brute_force_top_k(vectors, query_id, k):
    def score(vector):
        dot_product = sum(x * y for x, y in zip(vectors[query_id], vector))
        return max(-(2**63), min(2**63 - 1, dot_product))

    top_k = sorted(
        (-score(vector), n) for n, vector in vectors.items() if n != query_id
    )[:k]
    return [
        (query_id, rank, n, -neg_score)
        for rank, (neg_score, n) in enumerate(top_k, start=1)
    ]


def build_index(vectors, max_magnitude):
    columns = {
        "part": [0] * len(vectors),
        "vec_id": list(vectors),
        "vector": list(vectors.values()),
    }
    return BlockIndex(
        build_index_part(8, pa.table(columns)).to_pylist()[0], max_magnitude
    )


def search(index, vectors, query_ids, k):
    queries = np.array([vectors[n] for n in query_ids])
    hits = index.top(queries, k, np.array(query_ids))
    return [(query_ids[query_idx], n, score) for query_idx, n, score in zip(*hits)]


def expected_neighbors(vectors, query_ids, k):
    return [
        (q, n, score)
        for q in query_ids
        for _, _, n, score in brute_force_top_k(vectors, q, k)
    ]


def test_tiled_search_matches_brute_force(spark):
    rng = random.Random(0)
    vectors = {
        n: rng.choices(range(-2, 3), k=rng.choice([0, 3, 4, 4])) for n in range(-9, 200)
    }
    vectors |= {n: [2, 2, 2, 2] for n in range(200, 300)}
    edge_cases = [
        (300, None),
        (305, [9, None]),
        (None, [9, 9]),
        (200, [2, 2, 2, 2]),
        (200, [1]),
    ]
    df = spark.createDataFrame(
        [*vectors.items(), *edge_cases], "vec_id long, vector array<long>"
    )
    df = df.coalesce(2).withColumns(
        {name: F.lit("theirs") for name in ("part", "row", "rank")}
    )
    layout = SearchLayout(block_size=4, segment_size=70, batch_size=25)
    result_df = top_inner_products(df, df.filter("vec_id % 5 = 0"), 5, layout)
    assert collect_sorted_rows(result_df) == [
        row for n in range(-5, 300, 5) for row in brute_force_top_k(vectors, n, 5)
    ]


@pytest.mark.parametrize("largest", [100, 2**20, 2**30, 2**62])
@pytest.mark.parametrize("count", [1, 3, 50])
def test_scores_are_exact_at_any_magnitude_and_with_few_vectors(largest, count):
    rng = random.Random(largest)
    vectors = {
        n: [rng.randint(-largest, largest) for _ in range(6)] for n in range(count)
    }
    query_ids = list(vectors)
    assert search(
        build_index(vectors, largest), vectors, query_ids, 5
    ) == expected_neighbors(vectors, query_ids, 5)


@pytest.mark.parametrize("k", [1, 5, 40])
@pytest.mark.parametrize("largest", [1, 100])
def test_batched_search_returns_top_k_per_query(largest, k):
    points = np.random.default_rng(k).integers(-largest, largest + 1, (1601, 12))
    vectors = dict(enumerate(points.tolist())) | {0: [0] * 12}
    query_ids = list(range(0, 1601, 50))
    assert search(
        build_index(vectors, largest), vectors, query_ids, k
    ) == expected_neighbors(vectors, query_ids, k)


def test_scores_one_block_per_query_for_duplicate_vectors():
    vectors = {n: [3, -1] for n in range(2000)}
    query_ids = [0, 1000, 1999]
    index = build_index(vectors, 3)
    assert search(index, vectors, query_ids, 5) == expected_neighbors(
        vectors, query_ids, 5
    )
    assert index.blocks_scored == len(query_ids)


def test_prunes_most_blocks_when_ids_are_clustered_by_content():
    rng = np.random.default_rng(0)
    centroids = np.repeat(rng.integers(-50, 50, (40, 16)), 50, axis=0)
    points = centroids + rng.integers(-3, 3, (2000, 16))
    vectors = dict(enumerate(points.tolist()))
    index = build_index(vectors, 60)
    assert search(index, vectors, [777], 5) == expected_neighbors(vectors, [777], 5)
    assert index.blocks_scored < 0.1 * 2000 / 8


def test_quantize_rounds_down_and_returns_null_for_non_finite_input(spark):
    rows = [[0.999, -0.001], [], None, [1.0, None], [float("nan")], [float("-inf")]]
    embeddings_df = spark.createDataFrame(
        [(row,) for row in rows], "embedding array<float>"
    )
    actual = [
        vector for (vector,) in embeddings_df.select(quantize("embedding")).collect()
    ]
    assert actual == [[255, -1], [], None, None, None, None]
