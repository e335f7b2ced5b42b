"""Connected components of many separate graphs, a few of which may be very large."""

from collections import Counter
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from indexframe.operators.large_groups import find_large_groups, with_group_totals
from indexframe.storage import stage

_COMPONENTS_SCHEMA = (
    "graph bigint, node string, component string, component_size bigint"
)


def connected_components(edges: DataFrame, max_task_edges: int = 500_000) -> DataFrame:
    """Return each connected ``node`` with its ``component`` (minimum node ID) and component size.

    ``edges`` has the columns ``graph``, ``node`` and ``other``. Graphs with at most
    ``max_task_edges`` edges are solved in a single task. Larger ones use distributed contraction.
    """
    edges = stage(_orient_edges(edges, "node", "other"))
    large_graphs = find_large_groups(edges, ["graph"], max_task_edges)
    if large_graphs.isEmpty():
        return edges.groupBy("graph").applyInArrow(_union_find, _COMPONENTS_SCHEMA)
    large_graphs = stage(large_graphs)
    small_graph_edges = edges.join(large_graphs, "graph", "anti")
    small_graph_components = small_graph_edges.groupBy("graph").applyInArrow(
        _union_find, _COMPONENTS_SCHEMA
    )
    return small_graph_components.unionByName(
        _contract_to_stars(edges.join(large_graphs, "graph", "semi"))
    )


def flood_fill(
    num_nodes: int, is_adjacent: Callable[[int, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Label each node with the minimum node index in its component, within a single task.

    ``is_adjacent(node, candidates)`` indicates which ``candidates`` are adjacent to ``node``. Only
    unlabelled nodes are passed as candidates, and the edges are never materialised.
    """
    component_ids = np.full(num_nodes, -1)
    for root in range(num_nodes):
        if component_ids[root] >= 0:
            continue
        component_ids[root], frontier = root, [root]
        while frontier and (unvisited := np.flatnonzero(component_ids < 0)).size:
            neighbours = unvisited[is_adjacent(frontier.pop(), unvisited)]
            component_ids[neighbours] = root
            frontier.extend(neighbours)
    return component_ids


def _union_find(edges: pa.Table) -> pa.Table:
    """Find one graph's components with union-find, using each set's minimum node as its root."""
    parent = {}

    def find_root(node: str) -> str:
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for endpoints in zip(edges["node"].to_pylist(), edges["other"].to_pylist()):
        min_root, max_root = sorted(map(find_root, endpoints))
        parent[max_root] = min_root
    roots = [find_root(node) for node in parent]
    sizes = Counter(roots)
    return pa.table(
        {
            "graph": pa.repeat(edges["graph"][0], len(roots)),
            "node": list(parent),
            "component": roots,
            "component_size": [sizes[root] for root in roots],
        }
    )


def _contract_to_stars(edges: DataFrame) -> DataFrame:
    """Alternate large-star and small-star steps until every component is a star.

    Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count
    never grows, and even a long chain converges in a roughly logarithmic number of steps.
    """
    while not _is_forest_of_stars(edges):
        symmetric_edges = edges.unionByName(
            edges.selectExpr("graph", "other AS node", "node AS other")
        )
        large_star = _with_least_neighbour(symmetric_edges).filter("other > node")
        edges = stage(
            _orient_edges(large_star, "other", "least(node, least_neighbour)")
        )
        small_star = _with_least_neighbour(edges).selectExpr(
            "*", "explode(array(node, other)) AS end"
        )
        edges = stage(_orient_edges(small_star, "end", "least_neighbour"))
    roots = edges.selectExpr("graph", "other AS node", "other").distinct()
    members = edges.unionByName(roots).withColumnRenamed("other", "component")
    return with_group_totals(
        members, ["graph", "component"], "node", component_size=(count("*"), F.sum)
    )


def _orient_edges(edges: DataFrame, src_expr: str, dst_expr: str) -> DataFrame:
    """Orient edges from larger ``node`` to smaller ``other``; drop self-loops and duplicates."""
    endpoints = f"{src_expr}, {dst_expr}"
    return (
        edges.selectExpr(
            "graph", f"greatest({endpoints}) AS node", f"least({endpoints}) AS other"
        )
        .filter("node <> other")
        .distinct()
    )


def _with_least_neighbour(edges: DataFrame) -> DataFrame:
    return with_group_totals(
        edges, ["graph", "node"], "other", least_neighbour=(F.min("other"), F.min)
    )


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    return (
        edges.selectExpr(
            "graph", "stack(2, node, true, other, false) AS (node, points)"
        )
        .groupBy("graph", "node")
        .agg(expr("any(points) AND count(*) > 1 AS is_unsettled"))
        .filter("is_unsettled")
        .isEmpty()
    )
