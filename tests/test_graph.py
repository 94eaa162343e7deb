"""Compare the graph algorithms with brute force on chains, hubs, cycles and random graphs."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import pairwise

import pytest

from firstdue.operators import skew
from firstdue.operators.graph import (
    connected_components,
    follow_pointers,
    nearest_source,
)
from firstdue.sources.scratch import ScratchFolder
from tests.support.results import sort_rows, collect_sorted_rows

CHAIN_LENGTH = 1500


@pytest.fixture(autouse=True)
def small_hubs(monkeypatch):
    """Treat any node with more than 50 rows as a hub, so that these small graphs are salted."""
    monkeypatch.setattr(skew, "SAMPLE_SHARE", 1.0)
    monkeypatch.setattr(skew, "ROWS_PER_PIECE", 50)


@pytest.fixture
def passes(monkeypatch):
    """Return a list that records one entry per algorithm iteration."""
    released_paths = []
    original_release = ScratchFolder.release

    def record_release(folder):
        released_paths.append(folder.path)
        original_release(folder)

    monkeypatch.setattr(ScratchFolder, "release", record_release)
    return released_paths


@pytest.fixture(scope="module")
def edges():
    rng = random.Random(1)
    sorted_chain = pairwise(range(10_000, 10_000 + CHAIN_LENGTH))
    shuffled_chain = pairwise(
        rng.sample(range(20_000, 20_000 + CHAIN_LENGTH), CHAIN_LENGTH)
    )
    cycles = [*pairwise([*range(-40, 0), -40]), *pairwise([*range(-90, -50), -90])]
    hub_edges = [(30_500, node) for node in range(30_000, 30_500)]
    random_edges = {tuple(sorted(rng.sample(range(300), 2))) for _ in range(260)}
    return [*sorted_chain, *shuffled_chain, *cycles, *hub_edges, *sorted(random_edges)]


def search(edges, sources):
    """Map reachable nodes to (distance, nearest source) by BFS, breaking ties by smallest source."""
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    visited = frontier = {source: (0, source) for source in sources}
    while frontier:
        candidates = defaultdict(list)
        for node, (distance, source) in frontier.items():
            for neighbour in neighbours[node] - visited.keys():
                candidates[neighbour].append((distance + 1, source))
        frontier = {node: min(labels) for node, labels in candidates.items()}
        visited = {**visited, **frontier}
    return visited


def test_connected_components_converges_in_few_iterations(spark, edges, passes):
    expected = {}
    for node in sorted({node for edge in edges for node in edge}):
        if node not in expected:
            expected.update(dict.fromkeys(search(edges, [node]), node))
    dirty_edges = [
        *edges,
        *((b, a) for a, b in edges[::7]),
        (99_999, 99_999),
        (5, None),
    ]
    result_df = connected_components(
        spark.createDataFrame(dirty_edges, "a bigint, b bigint")
    )
    assert collect_sorted_rows(result_df) == sort_rows(expected.items())
    assert 0 < len(passes) < 25


def test_nearest_source_traverses_long_chains_in_few_iterations(spark, edges, passes):
    sources = [
        10_000,
        20_700,
        20_003,
        -40,
        -20,
        30_007,
        30_003,
        99_999,
        *range(0, 300, 25),
    ]
    result_df = nearest_source(
        spark.createDataFrame(edges, "a bigint, b bigint"),
        spark.createDataFrame([(node,) for node in sources * 2], "node bigint"),
    )
    expected = search(edges, sources)
    assert collect_sorted_rows(result_df) == sort_rows(
        (node, *label) for node, label in expected.items()
    )
    assert 0 < len(passes) < 25


def test_nearest_source_traverses_branching_chain_and_dense_core(spark, passes):
    """Each loan in the chain has three holders: two chain nodes and one leaf node."""
    rng = random.Random(3)
    chain = [
        (-loan, node)
        for loan in range(1, CHAIN_LENGTH)
        for node in (loan, loan + 1, 10_000 + loan)
    ]
    core = [tuple(rng.sample(range(20_000, 20_100), 2)) for _ in range(500)]
    edges = [*chain, *core, (700, 20_000)]
    sources = [1, 20_050, 20_051]
    result_df = nearest_source(
        spark.createDataFrame(edges, "a bigint, b bigint"),
        spark.createDataFrame([(node,) for node in sources], "node bigint"),
    )
    expected = search(edges, sources)
    assert collect_sorted_rows(result_df) == sort_rows(
        (node, *label) for node, label in expected.items()
    )
    assert 0 < len(passes) < 36


def test_follow_pointers_finds_terminal_node_or_detects_cycle(spark, passes):
    rng = random.Random(2)
    pointers = {node: rng.randrange(220) for node in range(200)}
    pointers |= dict(pairwise(range(1000, 1000 + CHAIN_LENGTH)))
    pointers |= dict(pairwise([*range(-70, 0), -7])) | {
        -100: -100,
        -101: -102,
        -102: -101,
    }

    def find_terminal(node):
        for hops in range(len(pointers) + 1):
            if node not in pointers:
                return node, hops
            node = pointers[node]
        return None, None

    result_df = follow_pointers(
        spark.createDataFrame(pointers.items(), "node bigint, next bigint")
    )
    assert collect_sorted_rows(result_df) == sort_rows(
        (node, target, *find_terminal(node)) for node, target in pointers.items()
    )
    assert 0 < len(passes) < 15
