"""Whole-array steps on Arrow batches of text, for use inside tasks."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 * 2**20


def build_byte_mask(members: Iterable[int]) -> np.ndarray:
    """A table that says for each byte value whether it is one of ``members``."""
    return np.isin(np.arange(256), list(members))


IS_SPACE = build_byte_mask(b" \t\n\v\f\r")


def split_text_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows into about ``slice_bytes`` of ``text`` each, which bounds a task's working memory."""
    for batch in batches:
        if batch.num_rows:
            filled = (
                np.cumsum(pc.binary_length(batch["text"]).to_numpy()) // slice_bytes
            )
            cuts = [0, *(np.flatnonzero(np.diff(filled)) + 1), batch.num_rows]
            yield from (
                batch.slice(start, stop - start) for start, stop in pairwise(cuts)
            )


def release_free_memory() -> None:
    """Hand freed memory back to the system. Arrow and numpy each keep theirs, and a worker serves many tasks."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one. The constants are those of the SplitMix64 generator."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive groups of the given lengths start, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_group_ids(bounds: np.ndarray) -> np.ndarray:
    """The group number of every element of consecutive groups."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """All positions from each start up to its stop, one range after the other."""
    bounds = lengths_to_offsets(stops - starts)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], stops - starts)


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """The bounds of the runs over which no column changes."""
    changes = np.ones(len(columns[0]) + 1, bool)
    changes[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(changes)


def to_list_array(bounds: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def to_binary_array(bounds: np.ndarray, data: np.ndarray) -> pa.BinaryArray:
    """The bytes between consecutive bounds as Arrow values, without a copy."""
    offsets = pa.array(bounds, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(data)]
    )


@dataclass(frozen=True)
class TextSegments:
    """Parts of several texts, in order. Costly work is done once for each ``distinct`` part and spread by ``index``.

    Text ``t`` has the parts ``bounds[t]:bounds[t + 1]``; ``starts`` and ``stops`` are positions in its ``Utf8.data``.
    """

    distinct: pa.StringArray
    index: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    bounds: np.ndarray


@dataclass(frozen=True)
class Utf8:
    """The bytes of several texts, end to end. Text ``t`` is ``data[bounds[t]:bounds[t + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Utf8":
        texts = texts.cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def cut(self, before: np.ndarray) -> TextSegments:
        """Divide the texts, without losing a byte, in front of the bytes that ``before`` marks."""
        marks = np.append(before, True)
        marks[self.bounds] = True
        edges = np.flatnonzero(marks)
        return self._pieces(to_binary_array(edges, self.data), edges[:-1], edges[1:])

    def runs(self, inside: np.ndarray) -> TextSegments:
        """The longest runs of the bytes that ``inside`` marks."""
        joined = np.zeros(len(inside) + 1, bool)
        joined[1:-1] = inside[:-1] & inside[1:]
        joined[self.bounds] = False
        starts = np.flatnonzero(inside & ~joined[:-1])
        stops = np.flatnonzero(inside & ~joined[1:]) + 1
        return self._pieces(
            to_binary_array(lengths_to_offsets(stops - starts), self.data[inside]),
            starts,
            stops,
        )

    def words(self) -> TextSegments:
        """The runs of characters between ASCII white space."""
        return self.runs(
            (self.data != ord(" "))
            & ((self.data < ord("\t")) | (self.data > ord("\r")))
        )

    def character_spans(
        self, text: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Non-empty byte spans as code point spans within their ``text``, widened to whole characters."""
        begun = np.zeros(len(self.data) + 1, np.int32)
        np.cumsum(self.data & 0xC0 != 0x80, out=begun[1:])
        earlier = begun[self.bounds][text]
        return {
            "start": begun[starts + 1] - 1 - earlier,
            "stop": begun[stops] - earlier,
        }

    def _pieces(
        self, values: pa.BinaryArray, starts: np.ndarray, stops: np.ndarray
    ) -> TextSegments:
        coded = values.view(pa.string()).dictionary_encode()
        return TextSegments(
            coded.dictionary,
            coded.indices.to_numpy(),
            starts,
            stops,
            np.searchsorted(starts, self.bounds),
        )
