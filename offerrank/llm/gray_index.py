"""A hierarchical index of 64-bit codes for Hamming-distance search, based on the HA-Index of Tang et al. (2015).

Adjacent codes in Gray order share many bits. Each node covers a contiguous range of that order and stores the bits
common to the whole range, excluding those already stored by an ancestor. A search accumulates the Hamming distance as
it descends and prunes a subtree as soon as the maximum distance is exceeded.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

BITS = 64
FANOUT = 4
QUERIES_PER_STEP = 2_048


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the position of each code in the reflected Gray sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> np.uint64(shift))
    return codes


def move_mask_bits_to_top(codes: np.ndarray, mask: int) -> tuple[np.ndarray, int]:
    """Permute the codes and mask so that the masked bits are the most significant. Hamming distances are preserved."""
    permuted = np.zeros_like(codes)
    for target_bit, source_bit in enumerate(
        sorted(range(BITS), key=lambda bit: mask >> bit & 1)
    ):
        permuted |= (codes >> np.uint64(source_bit) & np.uint64(1)) << np.uint64(
            target_bit
        )
    return permuted, 2**BITS - 2 ** (BITS - mask.bit_count())


@dataclass(frozen=True)
class _TreeLevel:
    """The nodes at one depth. Node ``n`` covers ``span`` codes from ``n * span`` and stores the bits in ``masks[n]``."""

    masks: np.ndarray
    patterns: np.ndarray
    span: int


class GrayIndex:
    """A Hamming-distance index over an array of unsigned codes."""

    def __init__(self, codes: np.ndarray):
        self.order = np.argsort(gray_rank(codes), kind="stable")
        self.codes = codes[self.order]
        self.levels: list[_TreeLevel] = []
        and_bits = self.codes
        or_bits = self.codes
        span = 1
        while len(and_bits) > 1:
            group_starts = np.arange(0, len(and_bits), FANOUT)
            parent_and_bits = np.bitwise_and.reduceat(and_bits, group_starts)
            parent_or_bits = np.bitwise_or.reduceat(or_bits, group_starts)
            parent_varying_bits = np.repeat(parent_and_bits ^ parent_or_bits, FANOUT)[
                : len(and_bits)
            ]
            self._add_level(~(and_bits ^ or_bits) & parent_varying_bits, and_bits, span)
            and_bits = parent_and_bits
            or_bits = parent_or_bits
            span = span * FANOUT
        self._add_level(~(and_bits ^ or_bits), and_bits, span)

    def _add_level(self, masks: np.ndarray, bits: np.ndarray, span: int) -> None:
        self.levels.insert(0, _TreeLevel(masks, bits & masks, span))

    def close_pairs(
        self, max_distance: int, match_mask: int = 0
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of input indices for all pairs within ``max_distance`` whose ``match_mask`` bits are equal."""
        for start in range(0, len(self.codes), QUERIES_PER_STEP):
            queries = np.arange(start, min(start + QUERIES_PER_STEP, len(self.codes)))
            nodes = np.zeros_like(queries)
            distances = np.zeros(len(queries), np.uint8)
            for level in self.levels:
                children = nodes[:, None] * FANOUT + np.arange(FANOUT)
                # Each pair is found from its earlier code, so skip ranges that end at or before the query.
                is_candidate = (children < len(level.masks)) & (
                    (children + 1) * level.span > queries[:, None] + 1
                )
                parents = np.nonzero(is_candidate)[0]
                queries = queries[parents]
                nodes = children[is_candidate]
                diff_bits = (self.codes[queries] & level.masks[nodes]) ^ level.patterns[
                    nodes
                ]
                distances = distances[parents] + np.bitwise_count(diff_bits)
                is_match = (distances <= max_distance) & (
                    diff_bits & np.uint64(match_mask) == 0
                )
                queries = queries[is_match]
                nodes = nodes[is_match]
                distances = distances[is_match]
            yield self.order[queries], self.order[nodes]
