"""Split texts into the passages that ``substrings`` compares and assign each passage its MinHash LSH buckets.

A *paragraph* is a line of at least ``min_words`` words, or consecutive shorter lines with at least that many in total;
a blank line ends it. Its buckets are the bands of the MinHash signature of its shingles. Paragraph matching misses text
pasted into the middle of a paragraph, so every sliding window of ``min_words`` words also gets a single-value MinHash
(a minimizer). Adjacent windows usually share a minimizer, and each such run of windows forms a *stretch*.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from offerrank.llm.arrays import (
    TextSegments,
    Utf8,
    to_list_array,
    lengths_to_offsets,
    splitmix64,
    offsets_to_group_ids,
    concat_ranges,
    find_run_offsets,
)

PASSAGE_FIELDS = "start int, stop int, is_paragraph boolean, digest bigint, buckets array<bigint>, hashes array<bigint>"


@dataclass(frozen=True)
class Banding:
    """LSH banding of a MinHash signature with ``bands`` times ``rows`` values. Two sets collide if any band matches."""

    bands: int
    rows: int

    @classmethod
    def tuned(cls, similarity: float, recall: float, max_values: int) -> "Banding":
        """Choose the most rows per band (fewest false positives) that still reach ``recall`` at ``similarity``."""
        for rows in range(max_values, 0, -1):
            for bands in range(1, max_values // rows + 1):
                if cls(bands, rows).collision_chance(similarity) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_values} MinHash values cannot reach recall {recall} at similarity {similarity}"
        )

    def collision_chance(self, similarity: float) -> float:
        return 1 - (1 - similarity**self.rows) ** self.bands

    def buckets(self, hashes: np.ndarray, start_offsets: np.ndarray) -> np.ndarray:
        """Return one row of band hashes per set, where ``start_offsets`` marks the start of each set in ``hashes``."""
        multipliers = splitmix64(
            np.arange(self.bands * self.rows, dtype=np.uint64)
        ).reshape(self.bands, -1) | np.uint64(1)
        band_hashes = np.zeros((self.bands, len(start_offsets)), np.uint64)
        for band, band_multipliers in zip(band_hashes, multipliers, strict=True):
            for multiplier in band_multipliers:
                band[:] = splitmix64(
                    band ^ np.minimum.reduceat(hashes * multiplier, start_offsets)
                )
        return band_hashes.T


@dataclass(frozen=True)
class PassageDedupConfig:
    """Duplicate criteria: ``min_words`` identical consecutive words, or a similar paragraph of at least that length."""

    min_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    recall: float = 0.999
    max_minhash_values: int = 64

    def __post_init__(self) -> None:
        if not 1 <= self.shingle_words <= self.min_words:
            raise ValueError("A shingle needs between one word and min_words")

    @property
    def banding(self) -> Banding:
        return Banding.tuned(self.similarity, self.recall, self.max_minhash_values)

    def passages(self, texts: pa.Array) -> pa.RecordBatch:
        """Return the ``text`` index and the ``PASSAGE_FIELDS`` of every paragraph and stretch.

        ``start`` and ``stop`` are word offsets. ``hashes`` holds a paragraph's shingle hashes or a stretch's window
        hashes, in order. Passages with the same ``digest`` have the same hashes.
        """
        utf8 = Utf8.of(texts)
        words = utf8.words()
        vocab_bytes = words.distinct.cast(pa.binary()).to_pylist()
        hasher = _Grams(
            np.fromiter(map(xxh3_64_intdigest, vocab_bytes), np.uint64)[words.index]
        )
        return pa.concat_batches(
            [self._paragraphs(utf8, words, hasher), self._stretches(words, hasher)]
        )

    def _paragraphs(
        self, utf8: Utf8, words: TextSegments, hasher: "_Grams"
    ) -> pa.RecordBatch:
        line_breaks = np.searchsorted(
            words.starts, np.flatnonzero(utf8.data == ord("\n"))
        )
        line_offsets = np.union1d(line_breaks, words.bounds)
        blank_lines = line_breaks[1:][np.diff(line_breaks) == 0]
        is_long_line = np.diff(line_offsets) >= self.min_words
        boundaries = np.unique(
            np.concatenate(
                [
                    words.bounds,
                    blank_lines,
                    line_offsets[:-1][is_long_line],
                    line_offsets[1:][is_long_line],
                ]
            )
        )
        is_paragraph = np.diff(boundaries) >= self.min_words
        starts = boundaries[:-1][is_paragraph]
        stops = boundaries[1:][is_paragraph]
        shingles = hasher.of(self.shingle_words)[
            concat_ranges(starts, stops - self.shingle_words + 1)
        ]
        offsets = lengths_to_offsets(stops - starts - self.shingle_words + 1)
        return _build_passage_batch(
            words,
            starts,
            stops,
            True,
            self.banding.buckets(shingles, offsets[:-1]),
            shingles,
            offsets,
        )

    def _stretches(self, words: TextSegments, hasher: "_Grams") -> pa.RecordBatch:
        # Anchors must be long enough to avoid chance matches, but short enough that many windows share a minimizer.
        anchor_words = math.ceil(0.4 * self.min_words)
        window_starts = concat_ranges(
            words.bounds[:-1],
            np.maximum(words.bounds[:-1], words.bounds[1:] - self.min_words + 1),
        )
        minimizers = _sliding_minimum(
            hasher.of(anchor_words), self.min_words - anchor_words + 1
        )[window_starts]
        offsets = find_run_offsets(
            minimizers, offsets_to_group_ids(words.bounds)[window_starts]
        )
        starts = window_starts[offsets[:-1]]
        stops = window_starts[offsets[1:] - 1] + self.min_words
        window_hashes = hasher.of(self.min_words)[window_starts]
        return _build_passage_batch(
            words,
            starts,
            stops,
            False,
            minimizers[offsets[:-1], None],
            window_hashes,
            offsets,
        )


class _Grams:
    """Polynomial rolling hashes of word n-grams of any length, computed from prefix sums modulo 2 ** 64."""

    BASE = 0x100000001B3

    def __init__(self, word_hashes: np.ndarray):
        powers = np.cumprod(np.full(len(word_hashes), self.BASE, np.uint64))
        self._sums = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(word_hashes * powers)]
        )
        self._inverses = np.cumprod(
            np.full(len(word_hashes), pow(self.BASE, -1, 2**64), np.uint64)
        )

    def of(self, n_words: int) -> np.ndarray:
        window_sums = self._sums[n_words:] - self._sums[:-n_words]
        return splitmix64(window_sums * self._inverses[: len(window_sums)])


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        values = np.minimum(values[:-step], values[step:])
        span = span + step
    return values


def _build_passage_batch(
    words: TextSegments,
    starts: np.ndarray,
    stops: np.ndarray,
    is_paragraph: bool,
    buckets: np.ndarray,
    hashes: np.ndarray,
    hash_offsets: np.ndarray,
) -> pa.RecordBatch:
    text_ids = np.searchsorted(words.bounds, starts, side="right") - 1
    return pa.record_batch(
        {
            "text": text_ids,
            "start": (starts - words.bounds[text_ids]).astype(np.int32),
            "stop": (stops - words.bounds[text_ids]).astype(np.int32),
            "is_paragraph": np.full(len(text_ids), is_paragraph),
            "digest": np.add.reduceat(hashes, hash_offsets[:-1]).view(np.int64),
            "buckets": to_list_array(
                np.arange(len(text_ids) + 1) * buckets.shape[1],
                buckets.ravel().view(np.int64),
            ),
            "hashes": to_list_array(hash_offsets, hashes.view(np.int64)),
        }
    )
