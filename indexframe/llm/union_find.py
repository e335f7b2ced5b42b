"""Union-find over edge DataFrames, using only joins and aggregations.

Every join reads staged tables, so adaptive query execution can split the skewed join key of a
very large component.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from indexframe.llm.frames import stage

_JUMPS_PER_PASS = 2


def union_find(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its connected component's ``root``, given (``node``, ``other``) edges.

    The root is the smallest node in a component and has no row of its own. Each pass attaches
    every root to its smallest neighbouring root and compresses the paths. Two passes at least
    halve the number of roots that still have edges.
    """
    edges = stage(_canonicalize_edges(edges))
    forest = edges.limit(0).select("node", col("other").alias("root"))
    while not edges.isEmpty():
        new_parents = edges.groupBy("node").agg(F.min("other").alias("root"))
        forest = compress_paths(forest.unionByName(new_parents)).drop("depth")
        root_edges = find(find(edges, forest, "node", "node"), forest, "other", "other")
        edges = stage(_canonicalize_edges(root_edges))
    return forest


def find(df: DataFrame, forest: DataFrame, node_col: str, root_col: str) -> DataFrame:
    """Set ``root_col`` to the root of ``node_col``; an isolated node is its own root."""
    roots = forest.select(col("node").alias(node_col), col("root").alias("found_root"))
    joined = df.join(roots, node_col, "left")
    return joined.withColumn(root_col, coalesce("found_root", node_col)).drop(
        "found_root"
    )


def compress_paths(parents: DataFrame) -> DataFrame:
    """Resolve each ``node`` to the ``root`` of its tree and add its ``depth``.

    In ``parents``, the ``root`` column holds each node's direct parent. Pointer jumping multiplies
    the distance covered in each pass, so the number of passes is logarithmic in the chain length.
    Resolved nodes are skipped in later passes, so one long chain adds no work for other nodes.
    """
    pending = stage(
        parents.selectExpr("node", "root", "1L AS depth", "false AS has_arrived")
    )
    resolved = pending.limit(0)
    while not pending.isEmpty():
        next_hops = resolved.union(pending).toDF(
            "root", "next_root", "next_depth", "next_has_arrived"
        )
        for _ in range(_JUMPS_PER_PASS):
            pending = pending.join(next_hops, "root", "left").selectExpr(
                "node",
                "coalesce(next_root, root) AS root",
                "depth + coalesce(next_depth, 0) AS depth",
                "coalesce(next_has_arrived, true) AS has_arrived",
            )
        updated = stage(pending)
        resolved = resolved.union(updated.filter("has_arrived"))
        pending = updated.filter("NOT has_arrived")
    return resolved.drop("has_arrived")


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("node <> other")
        .selectExpr("greatest(node, other) AS node", "least(node, other) AS other")
        .distinct()
    )
