"""Random forest training. Each pass builds histograms for one level of every tree, then reduces them by tree."""

import math
from collections.abc import Iterator, Sequence

import numpy as np
from pyspark import RDD

from offerrank.trees.bins import ROWS_PER_BLOCK, hash_sampling_keys
from offerrank.trees.nodes import (
    get_split_nodes,
    split_open_leaves,
    create_leaves,
    route_rows_to_nodes,
    sample_candidate_features,
)

# Poisson(1) CDF scaled to 32 bits. A row's bootstrap count is the number of thresholds that its hash exceeds.
_POISSON_CDF_THRESHOLDS = (
    np.cumsum([math.exp(-1) / math.factorial(k) for k in range(10)]) * 2**32
).astype(np.uint32)
# Near the root, comparing a whole column for each split is faster than looking up each row's own split.
_MAX_COLUMNWISE_LEVELS = 5


def fit_forest_trees(
    binned_rdd: RDD,
    sizes: Sequence[int],
    class_weights: np.ndarray,
    seeds: Sequence[int],
    depth: int,
    rows_per_leaf: int,
) -> list[np.ndarray]:
    """Fit one tree per seed on a cached ``BinnedRows.parts`` RDD. ``sizes`` is the number of bins per feature."""
    num_features, max_bins = len(sizes), max(sizes)

    def get_candidate_features(tree: np.ndarray, seed: int) -> np.ndarray:
        return sample_candidate_features(
            tree, num_features, math.ceil(math.sqrt(num_features)), seed
        )

    def grow_level(
        active_trees: dict[int, np.ndarray], level: int
    ) -> dict[int, np.ndarray]:
        def compute_histograms(part: tuple) -> Iterator[tuple[int, np.ndarray]]:
            for seed, tree in broadcast_trees.value.items():
                yield seed, _compute_class_histograms(
                    part,
                    tree,
                    level,
                    get_candidate_features(tree, seed),
                    max_bins,
                    seed,
                )

        def split_leaves(
            keyed_counts: tuple[int, np.ndarray],
        ) -> tuple[int, np.ndarray]:
            seed, (negatives, positives) = keyed_counts[0], keyed_counts[1].astype(
                np.float64
            )
            weighted_positives = class_weights[1] * positives
            histograms = np.stack(
                [
                    negatives + positives,
                    class_weights[0] * negatives + weighted_positives,
                    weighted_positives,
                ]
            )
            tree = split_open_leaves(
                broadcast_trees.value[seed],
                histograms,
                get_candidate_features(broadcast_trees.value[seed], seed),
                rows_per_leaf,
            )
            tree["open"] &= (tree["totals"][:, 0] >= 2 * rows_per_leaf) & (
                tree["totals"][:, 2] > 0
            )
            return seed, tree

        broadcast_trees = binned_rdd.context.broadcast(active_trees)
        try:
            histograms_rdd = binned_rdd.flatMap(compute_histograms).reduceByKey(
                lambda acc, x: np.add(acc, x, dtype=np.int64)
            )
            return histograms_rdd.map(split_leaves).collectAsMap()
        finally:
            broadcast_trees.destroy()

    trees = {seed: create_leaves(0, 1) for seed in seeds}
    for level in range(depth):
        if active_trees := {
            seed: tree for seed, tree in trees.items() if tree["open"].any()
        }:
            trees |= grow_level(active_trees, level)
    return [_prune_tree(tree) for tree in trees.values()]


def _compute_class_histograms(
    part: tuple,
    tree: np.ndarray,
    level: int,
    candidate_features: np.ndarray,
    max_bins: int,
    seed: int,
) -> np.ndarray:
    """Count the rows in the tree's bootstrap sample per class, open leaf, candidate feature and bin."""
    bins, labels, _, sampling_keys = part
    flat_bins = bins.ravel()
    feature_offsets = np.arange(len(bins)) * len(labels)
    split_offsets = feature_offsets[tree["input"]]
    split_bins = tree["bin"].copy()
    left_children = tree["left"].astype(np.intp)
    leaf_index_by_node = np.where(tree["open"], tree["open"].cumsum() - 1, -1)
    candidate_offsets = feature_offsets[candidate_features.T.copy()]
    num_top_nodes = 1
    for _ in range(_MAX_COLUMNWISE_LEVELS - 1):
        num_top_nodes = 1 + 2 * np.count_nonzero(get_split_nodes(tree) < num_top_nodes)
    counts = np.zeros(
        (candidate_features.shape[1], 2 * len(candidate_features) * max_bins), np.int32
    )
    for start in range(0, len(labels), ROWS_PER_BLOCK):
        block = slice(start, start + ROWS_PER_BLOCK)
        bootstrap_counts = (
            (
                hash_sampling_keys(sampling_keys[block], seed)
                > _POISSON_CDF_THRESHOLDS[:, None]
            )
            .view(np.uint8)
            .sum(axis=0, dtype=np.uint8)
        )
        row_indices = np.flatnonzero(bootstrap_counts > 0)
        node_ids = (
            route_rows_to_nodes(
                tree[:num_top_nodes], bins[:, block], len(bootstrap_counts)
            )
            .take(row_indices)
            .astype(np.intp)
        )
        row_indices += start
        for _ in range(_MAX_COLUMNWISE_LEVELS, level):
            node_ids = left_children.take(node_ids) + (
                flat_bins.take(split_offsets.take(node_ids) + row_indices)
                > split_bins.take(node_ids)
            )
        leaf_indices = leaf_index_by_node.take(node_ids)
        active_rows = np.flatnonzero(leaf_indices >= 0)
        row_indices = row_indices.take(active_rows)
        leaf_indices = leaf_indices.take(active_rows)
        sample_weights = bootstrap_counts.take(row_indices - start).astype(np.int32)
        histogram_offsets = (2 * leaf_indices + labels.take(row_indices)) * max_bins
        for histogram, offsets_by_leaf in zip(counts, candidate_offsets, strict=True):
            np.add.at(
                histogram,
                histogram_offsets
                + flat_bins.take(offsets_by_leaf.take(leaf_indices) + row_indices),
                sample_weights,
            )
    counts_by_class = counts.reshape(
        candidate_features.shape[1], len(candidate_features), 2, max_bins
    ).transpose(2, 1, 0, 3)
    return counts_by_class.astype(np.min_scalar_type(counts.max()), order="C")


def _prune_tree(tree: np.ndarray) -> np.ndarray:
    """Merge sibling leaves that predict the same class, keeping the model small enough to serialize with every task."""
    tree, predictions = tree.copy(), 2 * tree["totals"][:, 2] > tree["totals"][:, 1]
    left_children = tree["left"]
    for node in get_split_nodes(tree)[::-1]:
        left = left_children[node]
        if (
            left_children[left] == left
            and left_children[left + 1] == left + 1
            and predictions[left] == predictions[left + 1]
        ):
            left_children[node] = node
    return tree
