"""Iterative graph algorithms built from joins and aggregations.

All run to convergence, regardless of path length. High-degree nodes, which iterations may create,
are salted. Each iteration is checkpointed to the shared folder, so losing an executor recomputes
only that iteration.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firstdue.operators.rows import top_n_per_key
from firstdue.operators.skew import HotKeys, sample_keys, skew_aware_join
from firstdue.sources.scratch import ScratchFolder, materialize

# Contracting a node adds a shortcut between every pair of its neighbours, so limit its degree.
MAX_CONTRACTION_DEGREE = 4


def iterate_while(
    state: DataFrame, step: Callable[[DataFrame], DataFrame], condition: Column
) -> DataFrame:
    """Apply `step` once, then repeat while the aggregate `condition` is true for its result."""
    folder = ScratchFolder(state.sparkSession)
    state = folder.store(state)
    while True:
        previous_folder = folder
        folder = ScratchFolder(state.sparkSession)
        state = folder.store(step(state))
        previous_folder.release()
        if not state.agg(condition).first()[0]:
            return state


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` that has an edge (`a`, `b`) to another node with its `component`.

    A component is identified by its smallest node. A node's parent is its smallest neighbour, if
    that is smaller than the node itself. Each iteration relinks the edges to those parents, which
    shortens all paths at once, until only stars remain (after Liu and Tarjan, "Simple Concurrent
    Labeling Algorithms for Connected Components", 2019).
    """

    def relink_to_parents(oriented_edges: DataFrame) -> DataFrame:
        parents = oriented_edges.groupBy("high").min("low")
        endpoints = sample_keys(oriented_edges).select(
            F.explode(F.array("high", "low")).alias("node")
        )
        hot_nodes = HotKeys.find(endpoints, ["node"])
        joined = oriented_edges
        for endpoint in ("high", "low"):
            lookup = parents.toDF(endpoint, f"{endpoint}_parent")
            joined = skew_aware_join(
                joined,
                lookup,
                [endpoint],
                "left",
                replace(hot_nodes, columns=[endpoint]),
            )
        is_parent_edge = F.col("low") == F.col("high_parent")
        src = F.when(is_parent_edge, F.col("high")).otherwise(F.col("high_parent"))
        dst = F.coalesce("low_parent", "low")
        return (
            joined.filter(src != dst)
            .groupBy(F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low"))
            .agg(
                F.bool_or(~is_parent_edge | F.col("low_parent").isNotNull()).alias(
                    "moved"
                )
            )
        )

    oriented_edges = edges.filter(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    )
    stars = iterate_while(oriented_edges, relink_to_parents, F.bool_or("moved"))
    roots = stars.select(F.col("low").alias("high"), "low").distinct()
    return stars.drop("moved").unionByName(roots).toDF("node", "component")


def follow_pointers(pointers: DataFrame) -> DataFrame:
    """Follow each `node`'s single `next` pointer to a terminal node, using pointer jumping.

    Returns the pointers with the terminal node as `end` and the number of `hops` to it, both null
    if the path enters a cycle. Each iteration doubles the distance covered.
    """

    def jump_pointers(paths: DataFrame) -> DataFrame:
        successors = paths.select("node", F.struct("end", "hops", "done")).toDF(
            "end", "on"
        )
        is_resolved = F.coalesce("on.done", F.lit(True))
        unresolved = paths.filter(~F.col("done"))
        hot_nodes = HotKeys.find(sample_keys(unresolved), ["end"])
        extended = skew_aware_join(
            unresolved, successors, ["end"], "left", hot_nodes
        ).select(
            "node",
            "next",
            F.coalesce("on.end", "end").alias("end"),
            (F.col("hops") + F.coalesce("on.hops", F.lit(0))).alias("hops"),
            is_resolved.alias("done"),
            is_resolved.alias("just_done"),
        )
        return extended.unionByName(
            paths.filter("done").withColumn("just_done", F.lit(False))
        )

    paths = pointers.withColumns(
        {"end": F.col("next"), "hops": F.lit(1).cast("bigint"), "done": F.lit(False)}
    )
    # If any unresolved path has a terminal node, the one closest to it resolves in the next
    # iteration. So once an iteration resolves nothing, all remaining paths lead into cycles.
    paths = iterate_while(
        paths, jump_pointers, F.bool_or("just_done") & ~F.bool_and("done")
    )
    resolved_columns = [
        F.when(F.col("done"), F.col(name)).alias(name) for name in ("end", "hops")
    ]
    return paths.select("node", "next", *resolved_columns)


def nearest_source(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Find the nearest `source` and its `distance` for each `node` in or connected to `sources`.

    Edges (`a`, `b`) are undirected. Ties are broken by the smallest source.

    Each iteration contracts a fraction of the low-degree nodes, so chains and trees of any length
    are eliminated in logarithmically many iterations. Distances propagate edge by edge only in the
    remaining dense core. Contracted nodes then derive theirs from their neighbours, in reverse
    contraction order.

    Internally, a weighted edge leads from a `node` either `to` a neighbour or, when `to` is null,
    directly to a `source`.
    """
    endpoints = edges.filter(F.col("a") != F.col("b")).select("a", "b")
    unit_edges = (
        endpoints.union(endpoints.select("b", "a"))
        .toDF("node", "to")
        .withColumn("distance", F.lit(1))
    )
    source_edges = sources.select(
        "node", F.col("node").alias("source"), F.lit(0).alias("distance")
    )
    weighted_edges = unit_edges.unionByName(source_edges, allowMissingColumns=True)
    core, layers = _contract_graph(
        weighted_edges.withColumn("distance", F.col("distance").cast("bigint"))
    )
    labels = _propagate_distances(core)
    for layer in reversed(layers):
        weighted_edges = layer.select("node", F.inline("ways"))
        candidates = _distances_via_neighbours(
            weighted_edges, labels, HotKeys.find(sample_keys(weighted_edges), ["to"])
        )
        labels = labels.union(
            materialize(
                _keep_shortest(
                    candidates.union(_direct_source_distances(weighted_edges)), "node"
                )
            )
        )
    return labels


def _contract_graph(edges: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Return the core's edges, and each iteration's contracted nodes with their edges (`ways`)."""
    folder = ScratchFolder(edges.sparkSession)
    layers = []
    edges = folder.store(_keep_shortest(edges, "node", "to"))
    for iteration in count():
        layer = materialize(_select_contractible_nodes(edges, iteration))
        if layer.isEmpty():
            break
        layers.append(layer)
        outgoing_edges = layer.select("node", "ways", F.inline("ways"))
        neighbour_edges = outgoing_edges.filter(F.col("to").isNotNull())
        shortcuts = neighbour_edges.withColumn("on", F.explode("ways")).select(
            "to", "on.to", F.col("distance") + F.col("on.distance"), "on.source"
        )
        # A negative distance is a tombstone: it is the minimum for its endpoints, deleting the edge.
        tombstones = outgoing_edges.select("node", "to").union(
            neighbour_edges.select("to", "node")
        )
        tombstones = tombstones.select("*", F.lit(-1), F.lit(None))
        edges = _keep_shortest(edges.union(shortcuts).union(tombstones), "node", "to")
        is_active = (F.col("distance") >= 0) & ~F.col("node").eqNullSafe(F.col("to"))
        previous_folder = folder
        folder = ScratchFolder(edges.sparkSession)
        edges = folder.store(edges.filter(is_active))
        previous_folder.release()
    return edges, layers


def _select_contractible_nodes(edges: DataFrame, seed: int) -> DataFrame:
    """Select an independent set of low-degree nodes, by lowest degree and then by seeded hash."""
    priority = F.struct(F.count("to"), F.xxhash64("node", F.lit(seed)), "node")
    low_degree_nodes = (
        top_n_per_key(
            edges, ["node"], [F.asc_nulls_last("to")], MAX_CONTRACTION_DEGREE + 1
        )
        .groupBy("node")
        .agg(
            F.count("to").alias("neighbours"),
            priority.alias("lot"),
            F.collect_list(F.struct("to", "distance", "source")).alias("ways"),
        )
        .filter(F.col("neighbours") <= MAX_CONTRACTION_DEGREE)
    )
    neighbourhood = F.explode(F.array_append(F.array_compact("ways.to"), F.col("node")))
    return (
        low_degree_nodes.withColumn("at", neighbourhood)
        .groupBy("at")
        .agg(F.min(F.struct("lot", "ways")).alias("winner"))
        .filter(F.col("winner.lot.node") == F.col("at"))
        .select(F.col("at").alias("node"), "winner.ways")
    )


def _propagate_distances(edges: DataFrame) -> DataFrame:
    """Propagate distances one edge per iteration until none improves (Bellman-Ford)."""
    hot_nodes = HotKeys.find(sample_keys(edges), ["to"])

    def relax_edges(labels: DataFrame) -> DataFrame:
        candidates = _distances_via_neighbours(
            edges, labels.filter("improved"), hot_nodes
        )
        return (
            candidates.withColumn("improved", F.lit(True))
            .unionByName(labels.withColumn("improved", F.lit(False)))
            .groupBy("node")
            .agg(F.min(F.struct("distance", "source", "improved")).alias("label"))
            .select("node", "label.*")
        )

    labels = _direct_source_distances(edges).withColumn("improved", F.lit(True))
    return iterate_while(labels, relax_edges, F.bool_or("improved")).drop("improved")


def _direct_source_distances(edges: DataFrame) -> DataFrame:
    return edges.filter(F.col("to").isNull()).select("node", "distance", "source")


def _distances_via_neighbours(
    edges: DataFrame, labels: DataFrame, hot_nodes: HotKeys
) -> DataFrame:
    neighbour_labels = labels.select("node", F.struct("distance", "source")).toDF(
        "to", "on"
    )
    return skew_aware_join(edges, neighbour_labels, ["to"], hot=hot_nodes).select(
        "node",
        (F.col("distance") + F.col("on.distance")).alias("distance"),
        "on.source",
    )


def _keep_shortest(paths: DataFrame, *keys: str) -> DataFrame:
    shortest = F.min(F.struct("distance", "source")).alias("best")
    return paths.groupBy(*keys).agg(shortest).select(*keys, "best.*")
