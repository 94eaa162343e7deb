"""Connected components via distributed union-find, with parallelism scaled to the edge count."""

from __future__ import annotations

from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firstdue.operators.graph import connected_components
from firstdue.sources.scratch import materialize

EDGES_PER_TASK = 250_000


def union_find(links: DataFrame, edges_per_task: int = EDGES_PER_TASK) -> DataFrame:
    """Map each `node` to its `component`, identified by the component's smallest node id.

    `links` is a materialized edge list (`a`, `b`). Edges are hash-partitioned evenly across tasks
    regardless of component size, and each task reduces its edges to a star forest. Forests from
    multiple tasks are then merged with joins.
    """
    num_tasks = max(1, ceil(links.count() / edges_per_task))
    forests = (
        links.withColumn("task", F.pmod(F.xxhash64("a", "b"), F.lit(num_tasks)))
        .groupBy("task")
        .applyInArrow(_find_roots, "a long, b long")
    )
    components = forests if num_tasks == 1 else connected_components(forests)
    return materialize(components.toDF("node", "component"))


def _find_roots(links: pa.Table) -> pa.Table:
    """Map each node to its root, the smallest node in its connected component."""
    parents: dict[int, int] = {}

    def find(node: int) -> int:
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = parents[parent]
            node = parent
        return node

    for edge in zip(links["a"].to_pylist(), links["b"].to_pylist()):
        min_root, max_root = sorted(map(find, edge))
        parents[max_root] = min_root
    return pa.table({"a": list(parents), "b": [find(node) for node in parents]})
