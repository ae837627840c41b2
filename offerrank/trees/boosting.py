"""Gradient boosting with log loss. Spark caches each row's margin and aggregates one histogram per tree level.

A margin is half the log-odds, as in MLlib. The first tree fits the labels -1 and 1; later trees fit the negative
gradient. Three optimizations speed up each pass without changing any sum: features with low joint cardinality are
bundled, only the smaller of two sibling nodes is aggregated (histogram subtraction), and targets are quantized just
enough to make that subtraction exact.

Each partition of the state RDD starts with its feature bundles, ``(features, code_bins)``, where
``code_bins[i, code]`` is the bin that a code represents for the bundle's i-th feature. Blocks of
``(is_holdout, codes, sampling_keys, margins)`` follow, with each code stored as ``2 * code + label``.

Every pass scans the whole state, so sampling keys are stored only when subsampling. The state is rewritten only every
few trees. In between, each pass applies the ``recent`` trees to the margins it needs, using their leaf bitmasks (see
``build_node_bitmasks``) and leaf values.
"""

import gc
import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial, reduce
from itertools import count

import numpy as np
from pyspark import RDD, StorageLevel

from offerrank.schema import SEED
from offerrank.sources.scratch import delete_checkpoint
from offerrank.trees.bins import ROWS_PER_BLOCK, hash_sampling_keys
from offerrank.trees.nodes import (
    NODES_PER_BITMASK,
    get_split_nodes,
    build_node_bitmasks,
    split_open_leaves,
    create_leaves,
    compute_mean_targets,
    sample_candidate_features,
)

CODES_PER_BUNDLE = 2_048
TREES_PER_STATE = 4
TREES_PER_CHECKPOINT = 25
# Above this many tasks, histograms are partially aggregated on executors before they reach the driver.
_MAX_DIRECT_COLLECT_TASKS = 128
# A task starts with far fewer GC-tracked objects than this, unless its imported modules have not been frozen yet.
_GC_FREEZE_THRESHOLD = 20_000


def fit_boosted_trees(
    binned_rdd: RDD,
    sizes: Sequence[int],
    class_weights: np.ndarray,
    num_rows: int,
    learning_rate: float,
    depth: int,
    rows_per_leaf: int,
    subsample: float,
) -> Iterator[tuple[np.ndarray, float, float]]:
    """Yield each boosting iteration's tree, its weight in the ensemble and the total holdout loss after adding it.

    ``binned_rdd`` is ``BinnedRows.parts`` and ``sizes`` is the number of bins per feature. Close the generator to
    unpersist the cached state.
    """
    # Targets never exceed 4 in magnitude, so any sum of multiples of this unit is exact in a double's 53 bits.
    unit = 2.0 ** (num_rows.bit_length() - 51)
    valid_bin_mask = np.arange(max(sizes)) < np.array(sizes)[:, None]
    reduce_depth = math.ceil(
        math.log(max(2, binned_rdd.getNumPartitions()), _MAX_DIRECT_COLLECT_TASKS)
    )

    def aggregate_histograms(
        tree: np.ndarray, nodes: np.ndarray, number: int
    ) -> tuple[np.ndarray, float]:
        task_kwargs = {
            "sizes": sizes,
            "number": number,
            "subsample": subsample,
            "unit": unit,
        }
        task = partial(
            _sums,
            ways=build_node_bitmasks(tree, nodes),
            nodes=len(nodes),
            recent=recent,
            **task_kwargs,
        )
        flat_sums, losses = state.mapPartitions(task).treeReduce(
            lambda acc, x: [*map(np.add, acc, x)], reduce_depth
        )
        sums = np.zeros((*flat_sums.shape[:-1], *valid_bin_mask.shape))
        sums[..., valid_bin_mask] = flat_sums
        return sums, float(class_weights @ losses)

    def grow_tree(sums: np.ndarray, number: int) -> np.ndarray:
        tree = create_leaves(0, 1)
        for level in range(1, depth + 1):
            parents = np.flatnonzero(tree["open"])
            candidate_features = sample_candidate_features(
                tree, len(sizes), math.ceil(subsample * len(sizes)), SEED + number
            )
            histograms = np.stack(
                [
                    sums[0, 0] + sums[0, 1],
                    *(class_weights[0] * sums[:, 0] + class_weights[1] * sums[:, 1]),
                ]
            )
            tree = split_open_leaves(
                tree,
                histograms[
                    :, np.arange(len(candidate_features))[:, None], candidate_features
                ],
                candidate_features,
                rows_per_leaf,
            )
            children = np.flatnonzero(tree["open"])
            if level == depth or not len(children):
                break
            smaller_siblings = np.arange(0, len(children), 2) + tree["totals"][
                children, 0
            ].reshape(-1, 2).argmin(axis=1)
            smaller_sums, _ = aggregate_histograms(
                tree, children[smaller_siblings], number
            )
            sums = np.repeat(
                sums[:, :, tree["left"][parents] != parents] - smaller_sums, 2, axis=2
            )
            sums[:, :, smaller_siblings] = smaller_sums
        return tree

    initial_state = binned_rdd.flatMap(
        partial(_init_partition_state, with_lots=subsample != 1)
    )
    state = previous_state = checkpointed_state = initial_state.persist(
        StorageLevel.MEMORY_AND_DISK
    )
    root, recent = (create_leaves(0, 1), np.array([0])), []
    try:
        root_sums, _ = aggregate_histograms(*root, 0)
        for number in count():
            tree, tree_weight = grow_tree(root_sums, number), (
                learning_rate if number else 1.0
            )
            leaves = np.setdiff1d(np.arange(len(tree)), get_split_nodes(tree))
            recent = [
                *recent,
                (
                    build_node_bitmasks(tree, leaves),
                    tree_weight * compute_mean_targets(tree)[leaves],
                ),
            ]
            should_checkpoint = (number + 1) % TREES_PER_CHECKPOINT == 0
            if (
                should_update_state := should_checkpoint
                or len(recent) == TREES_PER_STATE
            ):
                previous_state, state, recent = (
                    state,
                    state.mapPartitions(
                        partial(_update_partition_state, recent=recent)
                    ),
                    [],
                )
                state.persist(StorageLevel.MEMORY_AND_DISK)
            if should_checkpoint:
                state.checkpoint()
            root_sums, loss = aggregate_histograms(*root, number + 1)
            if should_update_state:
                previous_state.unpersist()
            if should_checkpoint:
                delete_checkpoint(checkpointed_state)
                checkpointed_state = state
            yield tree, tree_weight, loss
    finally:
        previous_state.unpersist()
        state.unpersist()
        delete_checkpoint(checkpointed_state)


def _init_partition_state(part: tuple, with_lots: bool) -> Iterator:
    bins, labels, holdout_mask, sampling_keys = part
    bundles, codes = _bundle_features(bins)
    yield bundles
    codes = 2 * codes + labels
    for is_holdout in (False, True):
        row_indices = np.flatnonzero(holdout_mask == is_holdout)
        for start in range(0, len(row_indices), ROWS_PER_BLOCK):
            block = row_indices[start : start + ROWS_PER_BLOCK]
            yield is_holdout, codes.take(block, axis=1), (
                sampling_keys[block] if with_lots else None
            ), np.zeros(len(block))


def _bundle_features(
    bins: np.ndarray,
) -> tuple[list[tuple[list[int], np.ndarray]], np.ndarray]:
    """Group features into bundles and return the bundles with each row's code per bundle.

    In descending order of bin count, each feature joins the bundle whose cardinality grows by the smallest factor, or
    starts a new bundle if it fits in none.
    """
    bundles = []
    codes = []
    sizes = bins.max(axis=1).astype(np.intp) + 1
    for feature in np.argsort(-sizes, kind="stable").tolist():
        joint_cardinalities = [
            np.count_nonzero(np.bincount(code * sizes[feature] + bins[feature]))
            for code in codes
        ]
        candidates = [
            i
            for i, cardinality in enumerate(joint_cardinalities)
            if cardinality <= CODES_PER_BUNDLE
        ]
        bundle_idx = min(
            candidates,
            key=lambda i: joint_cardinalities[i] / bundles[i][1].shape[1],
            default=len(bundles),
        )
        if bundle_idx == len(bundles):
            bundles.append(([], np.zeros((0, 1), np.uint8)))
            codes.append(np.zeros(bins.shape[1], np.uint16))
        joint_codes = codes[bundle_idx] * sizes[feature] + bins[feature]
        is_present = np.bincount(joint_codes) > 0
        (features, code_bins), (old_codes, new_bins) = bundles[bundle_idx], np.divmod(
            np.flatnonzero(is_present), sizes[feature]
        )
        bundles[bundle_idx] = [*features, feature], np.vstack(
            [code_bins[:, old_codes], new_bins.astype(np.uint8)]
        )
        codes[bundle_idx] = (
            (is_present.cumsum() - 1).astype(np.uint16).take(joint_codes)
        )
    return bundles, np.stack(codes)


def _index_bitmasks_by_code(
    ways: list[dict[int, np.ndarray]], bundles: list
) -> list[dict[int, np.ndarray]]:
    """Reindex the node bitmasks in ``ways`` by bundle and stored code, so a row needs only one lookup per bundle."""
    indexed_masks = [{} for _ in ways]
    for feature_masks, bundle_masks in zip(ways, indexed_masks, strict=True):
        for bundle_idx, bundle in enumerate(bundles):
            if masks := [
                feature_masks[feature].take(feature_bins)
                for feature, feature_bins in zip(*bundle, strict=True)
                if feature in feature_masks
            ]:
                bundle_masks[bundle_idx] = reduce(np.bitwise_and, masks).repeat(2)
    return [bundle_masks for bundle_masks in indexed_masks if bundle_masks]


def _slots(ways: list[dict[int, np.ndarray]], codes: np.ndarray) -> np.ndarray:
    """Return the index of the node each row reaches, or an index past the last node if it reaches none.

    ``ways`` holds node bitmasks from ``_index_bitmasks_by_code``.
    """
    slots = np.zeros(codes.shape[1], np.min_scalar_type(NODES_PER_BITMASK * len(ways)))
    for group_idx, bundle_masks in enumerate(ways):
        bits = reduce(
            np.bitwise_and,
            (
                masks.take(codes[bundle_idx], mode="wrap")
                for bundle_idx, masks in bundle_masks.items()
            ),
        )
        slots += (slots == group_idx * NODES_PER_BITMASK) * np.bitwise_count(bits - 1)
    return slots


def _freeze_imports() -> None:
    """Exempt loaded modules from the garbage collection after each task, which takes about as long as a short task."""
    if len(gc.get_objects()) > _GC_FREEZE_THRESHOLD:
        gc.freeze()


def _add_trees_to_margins(
    margins: np.ndarray, codes: np.ndarray, trees: list[tuple]
) -> np.ndarray:
    """Return the margins plus the predictions of ``trees``, each a pair of code-indexed bitmasks and leaf values."""
    for leaf_masks, leaf_values in trees:
        margins = margins + leaf_values.take(_slots(leaf_masks, codes))
    return margins


def _update_partition_state(partition: Iterable, recent: list[tuple]) -> Iterator:
    """Yield the partition's state with the ``recent`` trees added to its margins."""
    blocks = iter(partition)
    if bundles := next(blocks, None):
        yield bundles
        trees = [
            (_index_bitmasks_by_code(leaf_masks, bundles), leaf_values)
            for leaf_masks, leaf_values in recent
        ]
        for is_holdout, codes, sampling_keys, margins in blocks:
            yield is_holdout, codes, sampling_keys, _add_trees_to_margins(
                margins, codes, trees
            )


def _sums(
    partition: Iterable,
    ways: list[dict[int, np.ndarray]],
    nodes: int,
    recent: list[tuple],
    sizes: Sequence[int],
    number: int,
    subsample: float,
    unit: float,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row counts and target sums per class, node and bin for tree ``number``, plus holdout losses at the root."""
    _freeze_imports()
    blocks = iter(partition)
    bundles, losses = next(blocks, []), np.zeros(2)
    ways = _index_bitmasks_by_code(ways, bundles)
    trees = [
        (_index_bitmasks_by_code(leaf_masks, bundles), leaf_values)
        for leaf_masks, leaf_values in recent
    ]
    # Each row adds 1 to the real part and its target to the imaginary part, filling both histograms in one operation.
    bundle_histograms = [
        np.zeros(2 * code_bins.shape[1] * nodes, complex) for _, code_bins in bundles
    ]
    for is_holdout, codes, sampling_keys, margins in blocks:
        if is_holdout:
            if not ways:
                labels, margins = codes[0] & 1, _add_trees_to_margins(
                    margins, codes, trees
                )
                losses += np.bincount(
                    labels, np.logaddexp(0, (2.0 - 4.0 * labels) * margins), 2
                )
            continue
        node_indices = _slots(ways, codes)
        if ways or subsample != 1:
            is_selected = node_indices < nodes
            if subsample != 1:
                is_selected &= hash_sampling_keys(sampling_keys, SEED + number) < int(
                    subsample * 2**32
                )
            row_indices = np.flatnonzero(is_selected)
            codes, node_indices, margins = (
                values.take(row_indices, axis=-1, mode="wrap")
                for values in (codes, node_indices, margins)
            )
        terms = np.ones(len(node_indices), complex)
        terms.imag = signs = 2.0 * (codes[0] & 1) - 1
        if number:
            margins = _add_trees_to_margins(margins, codes, trees)
            terms.imag = (
                np.rint(4 / unit * signs / (1 + np.exp(2 * signs * margins))) * unit
            )
        for histogram, code in zip(bundle_histograms, codes, strict=True):
            flat_indices = (
                code.astype(np.min_scalar_type(len(histogram)), copy=False) * nodes
                + node_indices
            )
            np.add.at(histogram, flat_indices.astype(np.intp), terms)
    feature_histograms = {}
    for (features, code_bins), histogram in zip(
        bundles, bundle_histograms, strict=True
    ):
        nonzero_indices = np.flatnonzero(histogram.real > 0)
        terms, (code, class_node_indices) = histogram.take(nonzero_indices), np.divmod(
            nonzero_indices, 2 * nodes
        )
        for feature, feature_bins in zip(features, code_bins, strict=True):
            feature_histograms[feature] = np.zeros((2, nodes, sizes[feature]), complex)
            np.add.at(
                feature_histograms[feature].ravel(),
                class_node_indices * sizes[feature] + feature_bins.take(code),
                terms,
            )
    if bundles:
        flat_sums = np.concatenate(
            [feature_histograms[feature] for feature in range(len(sizes))], axis=-1
        )
        yield np.stack([flat_sums.real, flat_sums.imag]), losses
