"""Bin training rows into compact blocks: one byte per feature, versus about 200 bytes for a cached vector row."""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from offerrank.schema import LABEL
from offerrank.session import get_task_slots

WEIGHT = "_weight"
# A 64-bit row hash that determines all sampling. Duplicate rows are all counted, and are sampled together.
SAMPLING_KEY = "_lot"

# Training scans the data hundreds of times, so tasks should be neither too small nor too large.
MIN_ROWS_PER_TASK = 400_000
MAX_ROWS_PER_TASK = 2_500_000
# Small enough to fit in the CPU cache.
ROWS_PER_BLOCK = 65_536
MIN_EDGE_SAMPLE = 10_000
MAX_BINS = 256


@dataclass(frozen=True)
class BinnedRows:
    """Binned training data with ascending bin ``edges`` for each feature.

    ``parts`` holds one ``(bins, labels, is_holdout, sampling_keys)`` tuple per non-empty partition, where
    ``bins[feature, row]`` is the number of edges below the row's value.
    """

    edges: list[np.ndarray]
    parts: RDD

    @classmethod
    def of(
        cls,
        df: DataFrame,
        feature_cols: Sequence[str],
        num_rows: int,
        num_bins: int,
        holdout_condition: str = "false",
    ) -> "BinnedRows":
        """Bin all ``num_rows`` rows. Rows matching the SQL ``holdout_condition`` are not used to compute the edges."""
        if not 2 <= num_bins <= MAX_BINS:
            raise ValueError(f"An input can have 2 to {MAX_BINS} bins, not {num_bins}")
        edges = _edges(
            df.filter(f"NOT ({holdout_condition})"), feature_cols, num_rows, num_bins
        )

        def bin_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                *features, labels, is_holdout, sampling_keys = (
                    column.to_numpy(zero_copy_only=False) for column in batch.columns
                )
                matrix = np.array(
                    [*map(np.searchsorted, edges, features), labels, is_holdout],
                    np.uint8,
                )
                yield pa.record_batch(
                    {
                        "cells": [matrix.tobytes()],
                        "lots": [sampling_keys.astype(np.uint32).tobytes()],
                    }
                )

        def concat_batches(batches: Iterable[Row]) -> Iterator[tuple]:
            if batches := list(batches):
                matrix = np.hstack(
                    [
                        np.frombuffer(cells, np.uint8).reshape(len(edges) + 2, -1)
                        for cells, _ in batches
                    ]
                )
                yield matrix[:-2], matrix[-2], matrix[-1] > 0, np.hstack(
                    [np.frombuffer(keys, "u4") for _, keys in batches]
                )

        binned_df = df.selectExpr(
            *feature_cols, LABEL, holdout_condition, SAMPLING_KEY
        ).mapInArrow(bin_batches, "cells binary, lots binary")
        repartitioned_df = binned_df.repartition(
            _compute_num_tasks(num_rows, get_task_slots(df.sparkSession))
        )
        return cls(edges, repartitioned_df.rdd.mapPartitions(concat_batches))

    @property
    def sizes(self) -> list[int]:
        """The number of bins for each feature."""
        return [len(edges) + 1 for edges in self.edges]


def hash_sampling_keys(lots: np.ndarray, seed: int) -> np.ndarray:
    """Hash each sampling key in ``lots`` to a uniformly distributed 32-bit integer, independent across seeds."""
    hashes = lots + np.uint32(seed * 0x9E3779B9 % 2**32)
    for multiplier in (0x85EBCA6B, 0xC2B2AE35):
        hashes ^= hashes >> 15
        hashes *= np.uint32(multiplier)
    return hashes


def _compute_num_tasks(num_rows: int, task_slots: int) -> int:
    """Return the task count, in full waves once the data fills the cluster, as each pass waits for its last task."""
    return max(
        2,
        min(
            math.ceil(num_rows / MIN_ROWS_PER_TASK),
            task_slots * math.ceil(num_rows / MAX_ROWS_PER_TASK / task_slots),
        ),
    )


def _edges(
    df: DataFrame, feature_cols: Sequence[str], num_rows: int, num_bins: int
) -> list[np.ndarray]:
    """Compute bin edges from a sample of about ``num_bins ** 2`` rows, capping a row's duplicates at one bin's worth."""
    sample_size = max(num_bins**2, MIN_EDGE_SAMPLE)
    grouped_sample = df.filter(
        f"pmod(xxhash64({SAMPLING_KEY}), {num_rows}L) < {sample_size}"
    ).groupBy(SAMPLING_KEY, WEIGHT, *feature_cols)
    sample = (
        grouped_sample.agg(
            F.expr(f"{WEIGHT} * least(count(*), {sample_size // num_bins}) AS _mass")
        )
        .toArrow()
        .sort_by(SAMPLING_KEY)
    )
    return [
        _compute_quantile_edges(
            sample[name].to_numpy(), sample["_mass"].to_numpy(), num_bins
        )
        for name in feature_cols
    ]


def _compute_quantile_edges(
    values: np.ndarray, weights: np.ndarray, num_bins: int
) -> np.ndarray:
    """Return the midpoints between adjacent distinct values or, if too many, those nearest the weighted quantiles."""
    distinct_values, inverse_indices = np.unique(values, return_inverse=True)
    midpoints = (distinct_values[:-1] + distinct_values[1:]) / 2
    if len(distinct_values) <= num_bins:
        return midpoints
    cumulative_weights = np.cumsum(np.bincount(inverse_indices, weights))
    edge_indices = []
    for i in range(len(midpoints)):
        target_weight = (len(edge_indices) + 1) * cumulative_weights[-1] / num_bins
        if abs(cumulative_weights[i] - target_weight) < abs(
            cumulative_weights[i + 1] - target_weight
        ):
            edge_indices.append(i)
    return midpoints[edge_indices]
