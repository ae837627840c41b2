"""Connected components: local union-find on arrays, and a distributed algorithm on edge DataFrames."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerrank.llm.frames import lookup_join, store

EDGE_SCHEMA = "node bigint, other bigint"


def union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union each ``(left, right)`` index pair and return new ``roots``, the smallest index in each node's component."""
    roots = roots.copy()
    while (is_unmerged := roots[left] != roots[right]).any():
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, compressed_roots := roots[roots]):
            roots = compressed_roots
    return roots


def build_spanning_edges(nodes: np.ndarray, roots: np.ndarray) -> pa.Table:
    """Return an ``EDGE_SCHEMA`` edge from each non-root node to its root, preserving connectivity without all pairs."""
    is_non_root = roots != np.arange(len(roots))
    return pa.table({"node": nodes[is_non_root], "other": nodes[roots[is_non_root]]})


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component``, the smallest reachable node. Roots and isolated nodes are omitted.

    Alternates large-star and small-star steps (Kiveris et al., 2014) until every component is a star. A chain of n
    nodes takes about log n iterations, and no step collects all of a node's neighbours in one task.
    """
    oriented_df = edges_df.selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS other"
    ).filter("node != other")
    current_df = store(oriented_df.distinct())
    while not _is_star_forest(current_df):
        current_df = _small_star(_large_star(current_df))
    return current_df.withColumnRenamed("other", "component")


def with_cluster_id(df: DataFrame, key_col: str, edges_df: DataFrame) -> DataFrame:
    """Add a ``cluster`` id shared by rows whose ``key_col`` values are equal or connected in ``edges_df``."""
    components_df = connected_components(edges_df).withColumnRenamed("node", key_col)
    clustered_df = lookup_join(df, components_df, key_col, "left").withColumn(
        "cluster", F.coalesce("component", key_col)
    )
    return store(clustered_df.drop("component"))


def _find_min_neighbours(edges_df: DataFrame) -> DataFrame:
    return store(edges_df.groupBy("node").agg(F.min("other").alias("lowest")))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its minimum neighbour."""
    min_neighbours_df = _find_min_neighbours(edges_df).withColumnRenamed(
        "node", "other"
    )
    rewired_df = lookup_join(edges_df, min_neighbours_df, "other", "left").selectExpr(
        "node", "coalesce(lowest, other) AS other"
    )
    return store(rewired_df)


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to its minimum neighbour."""
    joined_df = lookup_join(edges_df, _find_min_neighbours(edges_df), "node")
    return store(
        joined_df.selectExpr(
            "IF(other = lowest, node, other) AS node", "lowest AS other"
        ).distinct()
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, node, true, other, false) AS (node, points)"
    )
    degree_checks_df = endpoints_df.groupBy("node").agg(
        F.expr("any(points) AND count(*) > 1 AS unsettled")
    )
    return degree_checks_df.filter("unsettled").isEmpty()
