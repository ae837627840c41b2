"""Assign vectors to spherical k-means cells, so that similar vectors share a cell.

The centroids are fitted on a bounded sample and broadcast. Oversized cells are not split, as that would separate some
similar pairs; ``tiles`` distributes their comparisons across tasks instead.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerrank.functions.values import sql_double
from offerrank.llm.arrays import to_list_array
from offerrank.llm.frames import store, deterministic_uniform_sql

KMEANS_ITERATIONS = 6
SAMPLES_PER_CELL = 8

_PRODUCTS_PER_STEP = 2**22
# Prevents rounding errors from assigning a vector to a core when it lies on the boundary.
_CORE_MARGIN = 1e-9


@dataclass(frozen=True)
class CellConfig:
    """Each vector is assigned to ``probes`` cells, fitted on up to roughly ``sample_values`` vector components."""

    probes: int = 4
    sample_values: int = 2**23


def assign_cells(
    distinct_df: DataFrame, threshold: float, plan: CellConfig
) -> DataFrame:
    """Add the ``cells`` and ``core`` columns to rows of ``key``, ``embedding`` and ``copies``.

    A core contains the vectors within an angle of ``arccos(threshold) / 2`` of a centroid, so any two of them have a
    cosine similarity of at least ``threshold``.
    """
    centroids_broadcast = distinct_df.sparkSession.sparkContext.broadcast(
        _first_centres(distinct_df, threshold, plan.sample_values)
    )
    core_cosine = math.sqrt((1 + threshold) / 2) + _CORE_MARGIN

    def assign_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dim, group in _group_by_dimension(batch):
                # Fall back to a single cell for dimensions too rare to appear in the sample.
                points = to_unit_vectors(group["embedding"])
                centroids = centroids_broadcast.value.get(dim, np.eye(1, dim))
                nearest = _find_nearest_centroids(points, centroids, plan.probes)
                is_outside_core = (points * centroids[nearest[:, 0]]).sum(
                    axis=1
                ) < core_cosine
                cell_ids = nearest + (dim << 32)
                cell_lists = to_list_array(
                    np.arange(len(group) + 1) * cell_ids.shape[1], cell_ids.ravel()
                )
                yield group.append_column(
                    "core", pa.array(cell_ids[:, 0], mask=is_outside_core)
                ).append_column("cells", cell_lists)

    embedding_type = distinct_df.schema["embedding"].dataType.simpleString()
    schema = f"key bigint, embedding {embedding_type}, copies bigint, core bigint, cells array<bigint>"
    return store(distinct_df.mapInArrow(assign_batches, schema))


def spherical_kmeans(points: np.ndarray, cells: float, max_cosine: float) -> np.ndarray:
    """Fit at most ``cells`` unit centroids, fewer for small samples. ``points`` must be unit vectors in random order.

    Centroids with a cosine similarity of at least ``max_cosine`` are merged, so that a large cluster of near-duplicates
    is not split across many cells.
    """
    centroids = _deduplicate_centroids(
        points[: math.ceil(min(cells, len(points) / SAMPLES_PER_CELL))], max_cosine
    )
    for _ in range(KMEANS_ITERATIONS):
        sums = np.zeros_like(centroids)
        np.add.at(sums, _find_nearest_centroids(points, centroids, 1)[:, 0], points)
        if (is_nonzero := sums.any(axis=1)).any():
            centroids = _deduplicate_centroids(
                _l2_normalize(sums[is_nonzero]), max_cosine
            )
    return centroids


def to_unit_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert vectors of the same dimension to a float64 matrix with L2-normalized rows."""
    return _l2_normalize(
        np.array(pc.list_flatten(vectors), np.float64).reshape(len(vectors), -1)
    )


def _first_centres(
    distinct_df: DataFrame, threshold: float, sample_values: int
) -> dict[int, np.ndarray]:
    """Fit centroids for each vector dimension. About 2 sqrt(n) cells balance assignment and comparison costs."""
    total_components = distinct_df.agg(F.sum(F.size("embedding"))).first()[0] or 1
    sample_fraction = min(1.0, sample_values / total_components)
    sample = (
        distinct_df.filter(
            f"{deterministic_uniform_sql('key')} < {sql_double(sample_fraction)}"
        )
        .toArrow()
        .sort_by("key")
    )
    return {
        dim: spherical_kmeans(
            to_unit_vectors(group["embedding"]),
            2 * math.sqrt(len(group) / sample_fraction),
            threshold,
        )
        for dim, group in _group_by_dimension(sample)
    }


def _group_by_dimension(
    rows: pa.RecordBatch | pa.Table,
) -> Iterator[tuple[int, pa.RecordBatch | pa.Table]]:
    dims = pc.list_value_length(rows["embedding"])
    for dim in pc.unique(dims).to_pylist():
        yield dim, rows.filter(pc.equal(dims, dim))


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row, scaling by its largest absolute component first to avoid overflow and underflow."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors


def _iter_cosine_blocks(
    points: np.ndarray, centroids: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (start row, float32 cosine similarities to the centroids) for each block of points."""
    block_size = max(1, _PRODUCTS_PER_STEP // len(centroids))
    centroids_t = centroids.T.astype(np.float32)
    for start in range(0, len(points), block_size):
        yield start, points[start : start + block_size].astype(np.float32) @ centroids_t


def _find_nearest_centroids(
    points: np.ndarray, centroids: np.ndarray, k: int
) -> np.ndarray:
    nearest = np.empty((len(points), min(k, len(centroids))), np.int64)
    for start, cosines in _iter_cosine_blocks(points, centroids):
        for centroid_idx in nearest[start : start + len(cosines)].T:
            centroid_idx[:] = cosines.argmax(axis=1)
            cosines[np.arange(len(cosines)), centroid_idx] = -np.inf
    return nearest


def _deduplicate_centroids(centroids: np.ndarray, max_cosine: float) -> np.ndarray:
    """Drop centroids whose cosine similarity to an earlier centroid is at least ``max_cosine``."""
    duplicate_masks = [
        np.tril(cosines >= max_cosine, start - 1).any(axis=1)
        for start, cosines in _iter_cosine_blocks(centroids, centroids)
    ]
    return centroids[~np.concatenate(duplicate_masks)]
