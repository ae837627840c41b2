"""Find near-duplicate vectors using spherical k-means cells and blockwise cosine similarity within each cell.

Identical vectors are deduplicated first. Each distinct vector is then assigned to its few nearest cells, so similar
pairs near a boundary still share one. Every match meets the threshold, but pairs with no cell in common are missed.
Cells are compared in tiles, and tasks return counts and spanning edges instead of all pairs. A dense group of near
duplicates forms a core (see ``vector_cells``), whose edges are counted without dot products, so its cost is linear.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerrank.functions.values import is_finite_sql, sql_double
from offerrank.llm.components import union_roots, with_cluster_id
from offerrank.llm.frames import lookup_join, store, with_group_aggregates
from offerrank.llm.tiles import assign_blocks, replicate_to_tiles, with_majority_flag
from offerrank.llm.vector_cells import CellConfig, to_unit_vectors, assign_cells

VECTORS_PER_BLOCK = 2_048

_IS_VALID_EMBEDDING = f"coalesce(forall(embedding, x -> {is_finite_sql('x')}) AND exists(embedding, x -> x != 0), false)"
_EMBEDDING_KEY = f"IF({_IS_VALID_EMBEDDING}, xxhash64(embedding), NULL)"


def find_near_duplicate_vectors(
    vectors_df: DataFrame,
    threshold: float = 0.95,
    plan: CellConfig = CellConfig(),
    block_vectors: int = VECTORS_PER_BLOCK,
) -> DataFrame:
    """Cluster rows of ``vec_id`` and ``embedding`` by cosine similarity of at least ``threshold``, in double precision.

    For each row, returns ``vec_id``, ``n_links`` (the number of other rows it matches directly), ``component_id``
    (the smallest id in its connected component) and ``kept`` (whether it has that id). Cells are fitted on samples
    limited by ``plan``, but all rows are assigned.

    Null, empty and zero vectors, and those with a null or non-finite element, match nothing. Vectors of different
    dimensions never match. Duplicate rows match each other, and all duplicates with the smallest id are kept.
    """
    keyed_df = vectors_df.selectExpr(
        "BIGINT(vec_id) AS vec_id", "embedding", f"{_EMBEDDING_KEY} AS key"
    )
    keys_df = store(keyed_df.drop("embedding"))
    distinct_df = keyed_df.groupBy("key").agg(
        F.first("embedding").alias("embedding"), F.count("*").alias("copies")
    )
    assigned_df = assign_cells(
        store(distinct_df.filter("key IS NOT NULL")), threshold, plan
    )

    edges_df = store(
        _compare_within_cells(assigned_df, threshold, block_vectors).union(
            _build_core_edges(assigned_df)
        )
    )
    link_counts_df = store(
        edges_df.groupBy("key").agg(F.sum("n_links").alias("n_links"))
    )
    with_counts_df = store(
        lookup_join(keys_df.filter("key IS NOT NULL"), link_counts_df, "key", "left")
    )
    clustered_df = with_cluster_id(
        with_counts_df, "key", edges_df.selectExpr("key AS node", "root AS other")
    )
    valid_df = with_group_aggregates(
        clustered_df, "cluster", component_id=F.min("vec_id")
    )
    return (
        valid_df.selectExpr(
            "vec_id", "coalesce(n_links, 0L) AS n_links", "component_id"
        )
        .union(keys_df.filter("key IS NULL").selectExpr("vec_id", "0L", "vec_id"))
        .withColumn("kept", F.expr("vec_id <=> component_id"))
    )


def _build_core_edges(assigned_df: DataFrame) -> DataFrame:
    """Return ``key``, ``n_links`` and ``root`` for each vector's matches with its exact duplicates and its core."""
    members_df = assigned_df.select("key", "copies", "core").filter("core IS NOT NULL")
    cores_df = store(
        members_df.groupBy("core").agg(
            F.sum("copies").alias("size"), F.min("key").alias("root")
        )
    )
    core_edges_df = lookup_join(members_df, cores_df, "core").selectExpr(
        "key", "size - 1 AS n_links", "root"
    )
    return core_edges_df.union(
        assigned_df.filter("core IS NULL AND copies > 1").selectExpr(
            "key", "copies - 1", "key"
        )
    )


def _compare_within_cells(
    assigned_df: DataFrame, threshold: float, block_vectors: int
) -> DataFrame:
    """Return ``key``, ``n_links`` (matches outside its core) and the local ``root`` for each matched vector per tile."""

    def compare_tile(tile: pa.Table) -> pa.Table:
        keys, copies, blocks = (
            tile[name].to_numpy() for name in ("key", "copies", "block")
        )
        cell, low_block, high_block = (
            tile[name][0].as_py() for name in ("cell", "low", "high")
        )
        unit_vectors = to_unit_vectors(tile["embedding"])
        cores = pc.coalesce(tile["core"], tile["key"]).to_numpy()
        row_idx = np.flatnonzero(blocks == low_block)
        col_idx = np.flatnonzero(blocks == high_block)
        is_match = (unit_vectors[row_idx] @ unit_vectors[col_idx].T >= threshold) & (
            cores[row_idx, None] != cores[col_idx]
        )
        pairs = np.nonzero(
            np.triu(is_match, 1) if low_block == high_block else is_match
        )
        left, right = _filter_pairs_by_first_cell(
            cell, tile["cells"].combine_chunks(), row_idx[pairs[0]], col_idx[pairs[1]]
        )
        n_links = np.bincount(left, copies[right], len(tile)) + np.bincount(
            right, copies[left], len(tile)
        )
        roots = union_roots(np.arange(len(tile)), left, right)
        return pa.table(
            {"key": keys, "n_links": n_links.astype(np.int64), "root": keys[roots]}
        ).filter(n_links > 0)

    members_df = with_majority_flag(
        assigned_df.withColumn("cell", F.explode("cells")), "cell", "core"
    )
    tiles_df = replicate_to_tiles(
        assign_blocks(
            members_df, "cell", "key", sql_double(1 / block_vectors), "settled"
        )
    )
    return tiles_df.groupBy("cell", "low", "high").applyInArrow(
        compare_tile, "key bigint, n_links bigint, root bigint"
    )


def _filter_pairs_by_first_cell(
    cell: int, cells: pa.ListArray, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Drop pairs that also share a lower-numbered cell, so each pair is counted only once."""
    cell_ids = cells.flatten().to_numpy()
    row_indices = pc.list_parent_indices(cells).to_numpy()
    lower_cell_mask = (cell_ids < cell) & np.isin(
        row_indices, np.concatenate([left, right]), kind="table"
    )
    cell_ids = cell_ids[lower_cell_mask]
    row_indices = row_indices[lower_cell_mask]
    for lower_cell in np.unique(cell_ids):
        in_cell = (
            np.bincount(row_indices[cell_ids == lower_cell], minlength=len(cells)) > 0
        )
        keep_mask = ~(in_cell[left] & in_cell[right])
        left, right = left[keep_mask], right[keep_mask]
    return left, right
