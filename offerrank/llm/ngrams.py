"""Array-based n-gram extraction and counting. Every word, however rare, is identified by its own 64-bit hash."""

import struct
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from offerrank.llm.arrays import offsets_to_group_ids, concat_ranges, find_run_offsets

# Hash used both as padding before the start of a text and as the end-of-text token predicted after its last word.
BOUNDARY_TOKEN = 0
MAX_RUN_LENGTH = 2

_BLOCK_SIZE = 2**15
_HEADER_FORMAT = "<qB"
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Grams:
    """A batch of n-grams, one per column of ``ids``, with the predicted word last. Ids index the hashes in ``words``.

    ``repeats`` is 1 where the predicted word directly follows ``MAX_RUN_LENGTH`` consecutive occurrences of itself.
    """

    words: np.ndarray
    ids: np.ndarray
    repeats: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, order: int) -> tuple["Grams", np.ndarray]:
        """Return the n-gram ending at each word and each end-of-text token, and the index of its text."""
        vocab, token_ids, offsets = _tokenize(texts)
        text_ids = offsets_to_group_ids(offsets)
        ids = np.zeros((order, len(token_ids)), np.int32)
        ids[-1] = token_ids
        for lag in range(1, order):
            ids[-1 - lag, lag:] = np.where(
                text_ids[lag:] == text_ids[:-lag], token_ids[:-lag], 0
            )
        run_offsets = find_run_offsets(token_ids, text_ids)
        repeats = np.zeros(len(token_ids), np.int8)
        long_runs = np.flatnonzero(np.diff(run_offsets) > MAX_RUN_LENGTH)
        repeats[
            concat_ranges(
                run_offsets[long_runs] + MAX_RUN_LENGTH, run_offsets[long_runs + 1]
            )
        ] = 1
        return cls(vocab, ids, repeats), text_ids

    def shards(self, n_shards: int) -> np.ndarray:
        """Return the shard of each n-gram, partitioning by the hash of the word before the predicted word."""
        return (self.words % n_shards).astype(np.min_scalar_type(n_shards))[
            self.ids[-2]
        ]

    def take(self, indices: np.ndarray) -> "Grams":
        """Select the n-grams at ``indices`` and prune the vocabulary to the words they use."""
        ids = self.ids.take(indices, axis=1).astype(np.intp)
        is_used = np.zeros(len(self.words), bool)
        is_used[ids] = True
        used_ids = np.flatnonzero(is_used)
        id_map = np.empty(len(self.words), np.int32)
        id_map[used_ids] = np.arange(len(used_ids))
        return Grams(self.words[used_ids], id_map.take(ids), self.repeats[indices])

    def packed(self) -> list[bytes]:
        return pack_arrays(self.words, self.repeats, *self.ids)

    @classmethod
    def unpacked(cls, data: pa.ListScalar) -> "Grams":
        vocab, repeats, *ids = unpack_arrays(data)
        return cls(vocab, np.stack(ids), repeats)


@dataclass(frozen=True)
class GramCounts:
    """Sorted word hashes in ``words`` and, for each order from 2 up, the sorted contexts, sorted n-grams and counts.

    A context key combines the index of the next shorter context with the preceding word (see ``extended``). An n-gram
    key combines the index of its context with the predicted word. Lower orders store continuation counts: the number
    of distinct preceding words.
    """

    words: np.ndarray
    levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, parts: Sequence[pa.ListScalar]) -> "GramCounts":
        """Count the n-grams across several serialized ``Grams`` batches."""
        vocab, ids = _merge_vocabularies(parts)
        result = cls(vocab, [])
        target_ids = ids.pop()
        context_ids = 0
        lower_order_ids = None
        while ids:
            context_keys, context_ids = factorize(
                result.extended(context_ids, ids.pop())
            )
            ngram_keys, ngram_ids = factorize(result.extended(context_ids, target_ids))
            if lower_order_ids is not None:
                suffix_ids = np.empty(len(ngram_keys), lower_order_ids.dtype)
                suffix_ids[ngram_ids] = lower_order_ids
                result.levels[-1] = (
                    *result.levels[-1][:2],
                    downcast_counts(np.bincount(suffix_ids)),
                )
            result.levels.append(
                (context_keys, ngram_keys, downcast_counts(np.bincount(ngram_ids)))
            )
            lower_order_ids = ngram_ids
        return result

    def extended(self, indices: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        """Encode each (index, word id) pair as one integer key. Id ``len(words)`` denotes out-of-vocabulary words."""
        return indices * np.int64(len(self.words) + 1) + word_ids

    def divided(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Decode keys into indices and word ids; the inverse of ``extended``."""
        return np.divmod(keys, len(self.words) + 1)

    def packed(self) -> list[bytes]:
        arrays = [self.words]
        for context_keys, ngram_keys, counts in self.levels:
            arrays += [
                np.diff(context_keys, prepend=0),
                np.diff(ngram_keys, prepend=0),
                counts,
            ]
        return pack_arrays(*arrays)

    @classmethod
    def unpacked(cls, data: pa.ListScalar) -> "GramCounts":
        vocab, *arrays = unpack_arrays(data)
        for deltas in arrays[::3] + arrays[1::3]:
            np.cumsum(deltas, out=deltas)
        return cls(
            vocab, list(zip(arrays[::3], arrays[1::3], arrays[2::3], strict=True))
        )


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the vocabulary hashes, the token id of each word and end-of-text token, and the offsets of each text."""
    # NumPy also uses the system allocator, so each library can reuse memory freed by the other.
    pool = pa.system_memory_pool()
    tokens = pc.ascii_split_whitespace(texts, memory_pool=pool)
    encoded = pc.dictionary_encode(tokens.values, memory_pool=pool)
    offsets = tokens.offsets.to_numpy()
    vocab_bytes = encoded.dictionary.cast(pa.binary())
    hashes = np.empty(len(encoded.dictionary), np.uint64)
    for block in blocks(len(hashes)):
        hashes[block] = np.fromiter(
            map(xxh3_64_intdigest, vocab_bytes[block].to_numpy(zero_copy_only=False)),
            np.uint64,
        )
    # Drop the empty tokens produced by empty texts and by leading or trailing whitespace.
    empty_indices = np.flatnonzero(
        pc.binary_length(tokens.values, memory_pool=pool).to_numpy() == 0
    )
    offsets = offsets - np.searchsorted(empty_indices, offsets)
    token_ids = np.insert(
        np.delete(encoded.indices.to_numpy(), empty_indices) + 1, offsets[1:], 0
    )
    return (
        np.insert(hashes.view(np.int64), 0, BOUNDARY_TOKEN),
        token_ids,
        offsets + np.arange(len(offsets)),
    )


def _merge_vocabularies(
    parts: Sequence[pa.ListScalar],
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the merged, sorted vocabulary and remapped id rows of serialized ``Grams``, unpacking one at a time."""
    vocab = np.concatenate([next(unpack_arrays(part)) for part in parts])
    vocab.sort()
    vocab = vocab[np.insert(vocab[1:] != vocab[:-1], 0, True)]
    index, ids = KeyIndex(vocab), []
    for part in map(Grams.unpacked, parts):
        ids.append(index.places(part.words).astype(np.int32).take(part.ids))
    return vocab, [np.concatenate(row) for row in zip(*ids, strict=True)]


def blocks(size: int) -> Iterator[slice]:
    """Yield consecutive slices that cover an array, small enough that temporary copies use negligible memory."""
    return (
        slice(start, min(start + _BLOCK_SIZE, size))
        for start in range(0, size, _BLOCK_SIZE)
    )


def downcast_counts(counts: np.ndarray) -> np.ndarray:
    """Cast non-negative integers to the smallest signed dtype that can hold them."""
    return counts.astype(
        np.min_scalar_type(-1 - int(counts.max(initial=0))), copy=False
    )


def pack_arrays(*arrays: np.ndarray) -> list[bytes]:
    """Compress signed integer arrays. Bytes are first grouped by significance (byte shuffle) to improve compression."""
    return [
        struct.pack(_HEADER_FORMAT, len(values), values.itemsize)
        + pa.compress(
            values.view(np.uint8).reshape(-1, values.itemsize).T.copy().ravel(),
            "zstd",
            asbytes=True,
        )
        for values in arrays
    ]


def unpack_arrays(data: pa.ListScalar) -> Iterator[np.ndarray]:
    """Lazily decompress the arrays serialized by ``pack_arrays``."""
    return (_unpack_array(part.as_buffer()) for part in data.values)


def _unpack_array(buffer: pa.Buffer) -> np.ndarray:
    size, itemsize = struct.unpack_from(_HEADER_FORMAT, buffer)
    byte_planes = pa.decompress(
        buffer[struct.calcsize(_HEADER_FORMAT) :], size * itemsize, "zstd", asbytes=True
    )
    return (
        np.stack(
            list(np.frombuffer(byte_planes, np.uint8).reshape(itemsize, size)), axis=1
        )
        .ravel()
        .view(f"i{itemsize}")
    )


def factorize(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values of the non-negative ``keys`` and the index of each key among them.

    When it fits, each key's position is packed into its low bits, because a plain sort is faster than an argsort.
    """
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        return np.unique(keys, return_inverse=True)
    keys = keys << index_bits
    for block in blocks(len(keys)):
        keys[block] |= np.arange(block.start, block.stop)
    keys.sort()
    codes = np.empty(len(keys), np.min_scalar_type(-len(keys)))
    n_distinct = 0
    # Compact the distinct values in place at the front of ``keys``, overwriting entries that were already processed.
    for block in blocks(len(keys)):
        values = keys[block] >> index_bits
        is_first = (
            np.diff(values, prepend=keys[n_distinct - 1] if n_distinct else -1) > 0
        )
        codes[keys[block] & (2**index_bits - 1)] = is_first.cumsum() + (n_distinct - 1)
        new_values = values[is_first]
        keys[n_distinct : n_distinct + len(new_values)] = new_values
        n_distinct += len(new_values)
    return keys[:n_distinct].copy(), codes


class KeyIndex:
    """A hash index that replaces repeated ``search_sorted_keys`` calls on the same ``keys``.

    Most lookups take two memory reads. Each slot stores twice the index of one key, with the low bit set if other keys
    collided with it. Only lookups that miss in such a slot fall back to binary search.
    """

    def __init__(self, keys: np.ndarray):
        self._keys = keys
        self._bits = len(keys).bit_length() + 1
        self._table = np.zeros(2**self._bits, np.min_scalar_type(2 * len(keys)))
        for block in blocks(len(keys)):
            self._table[self._slots(keys[block])] = self._entries(block)
        is_overflow = np.empty(len(keys), bool)
        for block in blocks(len(keys)):
            is_overflow[block] = self._table.take(
                self._slots(keys[block])
            ) != self._entries(block)
        overflow_indices = np.flatnonzero(is_overflow)
        self._other_keys = keys[overflow_indices]
        self._other_places = downcast_counts(np.append(overflow_indices, len(keys)))
        self._table[self._slots(self._other_keys)] |= 1

    def places(self, queries: np.ndarray) -> np.ndarray:
        entries = self._table.take(self._slots(queries))
        indices = (entries >> 1).astype(np.intp)
        is_miss = self._keys.take(indices) != queries
        np.maximum(indices, is_miss * len(self._keys), out=indices)
        collisions = np.flatnonzero(is_miss & (entries & 1 > 0))
        if len(collisions):
            indices[collisions] = self._other_places.take(
                search_sorted_keys(self._other_keys, queries.take(collisions))
            )
        return indices

    def _entries(self, block: slice) -> np.ndarray:
        return np.arange(2 * block.start, 2 * block.stop, 2, self._table.dtype)

    def _slots(self, values: np.ndarray) -> np.ndarray:
        return (
            values.view(np.uint64) * _GOLDEN_RATIO >> np.uint64(64 - self._bits)
        ).view(np.int64)


def search_sorted_keys(keys: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return the index of each query in the sorted, non-empty ``keys``, or ``len(keys)`` if it is not found.

    Queries are searched in ascending order to improve CPU cache locality.
    """
    order = np.argsort(queries)
    indices = np.empty(len(queries), np.intp)
    sorted_queries = queries.take(order)
    positions = np.searchsorted(keys, sorted_queries)
    indices[order] = np.where(
        keys.take(positions, mode="clip") == sorted_queries, positions, len(keys)
    )
    return indices
