"""Decision trees stored as level-order node arrays, grown one level at a time from histograms of the open leaves.

``totals`` holds the row count, weight sum and weighted target sum. A row goes to ``left`` if its bin for feature
``input`` is at most ``bin``, and to ``left + 1`` otherwise. A leaf routes every row to itself.
"""

from collections import defaultdict
from itertools import batched

import numpy as np

NODE_DTYPE = np.dtype(
    [
        ("input", "i2"),
        ("bin", "u1"),
        ("left", "i4"),
        ("open", "?"),
        ("gain", "f8"),
        ("totals", "f8", 3),
    ]
)
NODES_PER_BITMASK = 64
# Smaller gains are floating-point noise from a node whose targets are all equal.
_MIN_GAIN = 1e-20


def create_leaves(start_id: int, count: int) -> np.ndarray:
    """Create ``count`` open leaves with consecutive IDs starting at ``start_id``."""
    leaves = np.zeros(count, NODE_DTYPE)
    leaves["left"], leaves["bin"], leaves["open"] = (
        np.arange(start_id, start_id + count),
        np.iinfo(np.uint8).max,
        True,
    )
    return leaves


def get_split_nodes(tree: np.ndarray) -> np.ndarray:
    """Return the IDs of the internal nodes, with parents before their children."""
    return np.flatnonzero(tree["left"] != np.arange(len(tree)))


def split_open_leaves(
    tree: np.ndarray,
    histograms: np.ndarray,
    candidate_features: np.ndarray,
    min_rows_per_leaf: int,
) -> np.ndarray:
    """Split each open leaf to maximize weighted variance reduction, which is equivalent to Gini for binary labels.

    ``histograms[:, leaf, candidate, bin]`` holds the totals for one bin of ``candidate_features[leaf, candidate]``.
    """
    left_totals = histograms.cumsum(axis=-1)
    node_totals = left_totals[..., -1:]
    right_totals = node_totals - left_totals
    with np.errstate(divide="ignore", invalid="ignore"):
        gains = (
            left_totals[1]
            * right_totals[1]
            * (
                (left_totals[2] / left_totals[1] - right_totals[2] / right_totals[1])
                / node_totals[1]
            )
            ** 2
        )
    gains[np.minimum(left_totals[0], right_totals[0]) < max(min_rows_per_leaf, 1)] = 0
    to_split = np.flatnonzero(gains.max(axis=(1, 2)) > _MIN_GAIN)
    best_candidate, best_bin = np.divmod(
        gains.reshape(len(gains), -1).argmax(axis=1)[to_split], gains.shape[-1]
    )

    children = create_leaves(len(tree), 2 * len(to_split))
    children["totals"][::2], children["totals"][1::2] = (
        left_totals[:, to_split, best_candidate, best_bin].T,
        right_totals[:, to_split, best_candidate, best_bin].T,
    )
    tree, open_leaf_ids = tree.copy(), np.flatnonzero(tree["open"])
    tree["open"], tree["totals"][open_leaf_ids] = False, node_totals[:, :, 0, 0].T
    parent_ids = open_leaf_ids[to_split]
    tree["input"][parent_ids], tree["bin"][parent_ids] = (
        candidate_features[to_split, best_candidate],
        best_bin,
    )
    tree["left"][parent_ids], tree["gain"][parent_ids] = (
        children["left"][::2],
        gains[to_split, best_candidate, best_bin],
    )
    return np.concatenate([tree, children])


def sample_candidate_features(
    tree: np.ndarray, n_features: int, n_candidates: int, seed: int
) -> np.ndarray:
    """Return a seeded sample of ``n_candidates`` feature indices for each open leaf, in ascending order."""
    random_keys = np.random.default_rng([seed, len(tree)]).random(
        (tree["open"].sum(), n_features)
    )
    return np.sort(random_keys.argsort(axis=1)[:, :n_candidates], axis=1)


def route_rows_to_nodes(
    tree: np.ndarray, bins: np.ndarray | dict[int, np.ndarray], n_rows: int
) -> np.ndarray:
    """Return the leaf ID for each row, given the ``bins`` of every split feature. Intended for shallow trees."""
    row_node_ids = np.zeros(n_rows, np.min_scalar_type(2 * len(tree)))
    splits = tree[["input", "bin", "left"]].tolist()
    for node_id in get_split_nodes(tree).tolist():
        feature, split_bin, left = splits[node_id]
        row_node_ids += (row_node_ids == node_id).view(np.uint8) * (
            (bins[feature] > split_bin).view(np.uint8)
            + row_node_ids.dtype.type(left - node_id)
        )
    return row_node_ids


def build_node_bitmasks(
    tree: np.ndarray, nodes: np.ndarray
) -> list[dict[int, np.ndarray]]:
    """Build a bitmask of the reachable ``nodes`` per split feature and bin. No node may be an ancestor of another.

    ANDing a row's masks across features leaves only its own node's bit. Each entry covers ``NODES_PER_BITMASK`` nodes.
    """
    splits = tree[["input", "bin", "left"]].tolist()
    bitmasks = []
    for batch in batched(nodes.tolist(), NODES_PER_BITMASK):
        subtree_masks = defaultdict(
            int, {node: 1 << bit for bit, node in enumerate(batch)}
        )
        masks_by_feature = {}
        full_mask = 2 ** len(batch) - 1
        for node_id in get_split_nodes(tree)[::-1].tolist():
            feature, split_bin, left = splits[node_id]
            subtree_masks[node_id] = subtree_masks[left] | subtree_masks[left + 1]
            bin_masks = masks_by_feature.setdefault(
                feature, np.full(256, full_mask, np.min_scalar_type(full_mask))
            )
            bin_masks[: split_bin + 1] &= full_mask ^ subtree_masks[left + 1]
            bin_masks[split_bin + 1 :] &= full_mask ^ subtree_masks[left]
        bitmasks.append(masks_by_feature)
    return bitmasks


def compute_mean_targets(tree: np.ndarray) -> np.ndarray:
    """Return the weighted mean target of each node, or 0 for a root with no sampled rows."""
    _, weights, targets = tree["totals"].T
    return np.divide(targets, weights, out=np.zeros(len(tree)), where=weights > 0)
