"""Iterative graph algorithms. Each iteration is materialized, so executor loss costs at most one iteration."""

import heapq
from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waymark.execution import (
    ROWS_PER_BLOCK,
    map_blocks,
    materialize,
    materialize_counted,
    release,
    stored_step,
)


def follow_chains(nodes: DataFrame) -> DataFrame:
    """Resolve each ``node`` to its terminal node (``last``), whose ``next`` is null, and count the ``hops``.

    The graph must be acyclic. Uses pointer doubling, so a chain of n edges takes about log2(n)
    iterations.
    """
    pointers = nodes.selectExpr(
        "node",
        "coalesce(next, node) AS last",
        "int(next IS NOT NULL) AS hops",
        "next IS NULL AS done",
    )
    has_unresolved = True
    while has_unresolved:
        next_pointers = pointers.toDF("last", "further", "more_hops", "then_done")
        doubled = pointers.join(next_pointers, "last").selectExpr(
            "node", "further AS last", "hops + more_hops AS hops", "then_done AS done"
        )
        doubled, has_unresolved = materialize_counted(doubled, "NOT done")
        release(pointers)
        pointers = doubled
    return pointers.drop("done")


def order_cycles(
    nodes: DataFrame,
    locality_keys: Sequence[str],
    rows_per_block: int = ROWS_PER_BLOCK,
    count: int | None = None,
) -> DataFrame:
    """Add each integer ``node``'s ``cycle`` ID and a sort key, ``place``, that orders it after ``previous``.

    Nodes are partitioned into blocks in ``locality_keys`` order. Each block resolves its local cycles
    and contracts the rest to arcs, which pointer doubling orders in about log2(arcs) iterations. Pass
    the row ``count`` if ``nodes`` is already materialized.
    """
    if count is None:
        nodes, count = materialize_counted(nodes)
    schema = f"{nodes.schema.toDDL()}, arc bigint, step bigint, opens_arc boolean"
    traced_nodes = map_blocks(
        nodes, count, locality_keys, _trace_arcs, schema, rows_per_block
    )
    if count <= rows_per_block:
        return traced_nodes.selectExpr(*nodes.columns, "arc AS cycle", "step AS place")
    traced_nodes = materialize(traced_nodes)
    arcs = _order_arcs(traced_nodes.where("opens_arc").select("arc", "previous"))
    return traced_nodes.join(arcs, "arc", "left").selectExpr(
        *nodes.columns, "coalesce(least, arc) AS cycle", "struct(behind, step) AS place"
    )


@stored_step
def _order_arcs(arcs: DataFrame) -> DataFrame:
    """Find the minimum arc ID in each arc's cycle (``least``) and the offset from that arc (``behind``).

    Each arc tracks the minimum over a window of ``span`` arcs. Once the adjacent window of the same
    size has the same minimum, the two windows cover the entire cycle.
    """
    pointers = arcs.selectExpr("arc", "previous", "arc AS least", "0L AS behind")
    span, has_unresolved = 1, True
    while has_unresolved:
        next_pointers = pointers.selectExpr(
            "arc AS previous", "struct(previous, least, behind) AS next"
        )
        doubled = pointers.join(next_pointers, "previous").selectExpr(
            "arc",
            "next.previous",
            "least(least, next.least) AS least",
            f"if(next.least < least, {span} + next.behind, behind) AS behind",
            "least = next.least AS done",
        )
        doubled, has_unresolved = materialize_counted(doubled, "NOT done")
        release(pointers)
        pointers, span = doubled, 2 * span
    return pointers.select("arc", "least", "behind")


@stored_step
def connected_components(
    edges: DataFrame, rows_per_block: int = ROWS_PER_BLOCK
) -> DataFrame:
    """Label each ``node`` in an edge list with the minimum node ID of its ``component``.

    Each block of edges is contracted independently, and only components that span blocks carry over
    to the next iteration. There are few of these if nearby nodes have IDs that sort close together.
    """
    canonical_edges = edges.toDF("a", "b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    canonical_edges, count = materialize_counted(canonical_edges)
    node_type = canonical_edges.schema["low"].dataType.simpleString()
    schema = f"node {node_type}, component {node_type}"
    local_components = materialize(
        map_blocks(
            canonical_edges,
            count,
            ["high", "low"],
            _contract_edges,
            schema,
            rows_per_block,
        )
    )
    if count <= rows_per_block:
        return local_components

    min_components = materialize(
        local_components.groupBy("node").agg(F.expr("min(component) AS lowest"))
    )
    cross_edges = (
        local_components.join(min_components, "node")
        .where("component != lowest")
        .drop("node")
        .distinct()
    )
    merged_components = connected_components(cross_edges, rows_per_block).toDF(
        "lowest", "merged"
    )
    return min_components.join(merged_components, "lowest", "left").selectExpr(
        "node", "coalesce(merged, lowest) AS component"
    )


@stored_step
def shortest_distances(
    sources: DataFrame, edges: DataFrame, rows_per_block: int = ROWS_PER_BLOCK
) -> DataFrame:
    """Compute the shortest ``distance`` in hops to each string ``node`` reachable from ``sources``.

    ``edges`` has ``origin`` and ``node`` columns. Each iteration fully searches every block of edges,
    so the iteration count depends on how often a path crosses blocks, not on its length.
    """
    edges, count = materialize_counted(edges.select("origin", "node"))
    distances = checkpoint = sources.selectExpr("node", "0 AS distance")
    improved = True
    while improved:
        seeded_edges = edges.join(
            distances.toDF("origin", "distance"), "origin", "left"
        )
        schema = "node string, found int"
        candidates = map_blocks(
            seeded_edges,
            count,
            ["node", "origin"],
            _search_graph,
            schema,
            rows_per_block,
        )
        updated = distances.unionByName(candidates, allowMissingColumns=True).groupBy(
            "node"
        )
        updated = updated.agg(
            F.expr("min(distance) AS before"),
            F.expr("min(least(distance, found)) AS now"),
        )
        updated, improved = materialize_counted(updated, "NOT before <=> now")
        release(checkpoint)
        distances = updated.selectExpr("node", "now AS distance")
        checkpoint = updated
    return distances


def merge_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Add edges to a task-local union-find and return the minimum node index in each node's component."""
    while not np.array_equal(roots[left], roots[right]):
        left_roots = roots[left]
        right_roots = roots[right]
        np.minimum.at(
            roots,
            np.maximum(left_roots, right_roots),
            np.minimum(left_roots, right_roots),
        )
        while not np.array_equal(roots[roots], roots):
            roots = roots[roots]
    return roots


def _contract_edges(edges: pd.DataFrame) -> pd.DataFrame:
    codes, node_ids = pd.factorize(pd.concat([edges["high"], edges["low"]]), sort=True)
    roots = merge_roots(np.arange(len(node_ids)), *np.split(codes, 2))
    return pd.DataFrame({"node": node_ids, "component": node_ids[roots]})


def _trace_arcs(nodes: pd.DataFrame) -> pd.DataFrame:
    """Number the nodes of each arc (a cycle segment within the block), using its last node as the arc ID."""
    nodes = nodes.sort_values("node", ignore_index=True)
    indices = np.arange(len(nodes))
    prev = pd.Index(nodes["node"]).get_indexer(nodes["previous"])
    is_arc_start = prev < 0
    # Steps are counted from where an arc enters the block, or from the minimum node of a complete cycle.
    start = np.where(is_arc_start, indices - len(indices), indices)
    prev = np.where(is_arc_start, indices, prev)
    steps, span = np.zeros(len(indices), np.int64), 1
    while (needs_update := start[prev] < start).any():
        steps = np.where(needs_update, span + steps[prev], steps)
        start = np.minimum(start, start[prev])
        prev, span = prev[prev], 2 * span
    end = pd.Series(steps).groupby(start).transform("idxmax")
    return nodes.assign(
        arc=nodes["node"].to_numpy()[end], step=steps, opens_arc=is_arc_start
    )


def _search_graph(edges: pd.DataFrame) -> pd.DataFrame:
    adjacency = defaultdict(list)
    for origin, node in zip(edges["origin"], edges["node"]):
        adjacency[origin].append(node)
    seeds = edges.dropna()
    queue = sorted(set(zip(seeds["distance"].astype(int), seeds["origin"])))
    distances: dict[str, int] = {}
    while queue:
        distance, node = heapq.heappop(queue)
        if node not in distances:
            distances[node] = distance
            for neighbor in adjacency[node]:
                heapq.heappush(queue, (distance + 1, neighbor))
    return pd.DataFrame(list(distances.items()), columns=["node", "found"])
