"""A minimal perfect hash function using hash-and-displace (Belazzougui, Botelho and Dietzfelbinger, 2009).

Keys are hashed into small buckets, and each bucket stores one integer, its pilot, that maps its keys to free slots. The
``n`` keys map to slots 0 to ``n - 1``, and a lookup reads a single pilot. Unknown keys map to an arbitrary slot.
"""

import numpy as np

from offerrank.llm.arrays import lengths_to_offsets, splitmix64

KEYS_PER_BUCKET = 2
PILOT_DTYPE = np.dtype("<i4")


def bucket_count(n_keys: int) -> int:
    return n_keys // KEYS_PER_BUCKET + 1


def compute_buckets(hashes: np.ndarray, n_keys: int) -> np.ndarray:
    return (splitmix64(hashes) % np.uint64(bucket_count(n_keys))).astype(np.int64)


def compute_slots(hashes: np.ndarray, pilots: np.ndarray, n_keys: int) -> np.ndarray:
    """Return each key's slot given its bucket's pilot. A negative pilot is the bitwise NOT of a singleton's slot."""
    displaced_slots = splitmix64(
        hashes ^ splitmix64(pilots.astype(np.uint64))
    ) % np.uint64(n_keys)
    return np.where(pilots < 0, ~pilots, displaced_slots.astype(np.int64))


def find_pilots(hashes: np.ndarray) -> np.ndarray:
    """Find pilots for distinct unsigned 64-bit keys. The largest buckets are placed first, while most slots are free."""
    n_keys = len(hashes)
    if len(np.unique(hashes)) < n_keys:
        raise ValueError("A perfect hash needs distinct keys")
    buckets = compute_buckets(hashes, n_keys)
    bucket_sizes = np.bincount(buckets, minlength=bucket_count(n_keys))
    hashes_by_bucket = hashes[np.argsort(buckets)]
    offsets = lengths_to_offsets(bucket_sizes)
    pilots = np.zeros(len(bucket_sizes), PILOT_DTYPE)
    is_occupied = np.zeros(n_keys, bool)
    for size in range(bucket_sizes.max(), 1, -1):
        pending = np.flatnonzero(bucket_sizes == size)
        while len(pending):
            slots = compute_slots(
                hashes_by_bucket[offsets[pending, None] + np.arange(size)],
                pilots[pending, None],
                n_keys,
            )
            candidates = np.flatnonzero(~is_occupied[slots].any(axis=1))
            is_first_occurrence = np.zeros(len(candidates) * size, bool)
            is_first_occurrence[np.unique(slots[candidates], return_index=True)[1]] = (
                True
            )
            placed = candidates[is_first_occurrence.reshape(-1, size).all(axis=1)]
            is_occupied[slots[placed]] = True
            pending = np.delete(pending, placed)
            pilots[pending] += 1
    pilots[bucket_sizes == 1] = ~np.flatnonzero(~is_occupied)
    return pilots
