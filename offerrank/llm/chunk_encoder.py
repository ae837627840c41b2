"""Run a ``tokenizers`` model over Arrow text arrays, caching the token ids of each distinct word per task."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import AddedToken, Tokenizer

from offerrank.llm.arrays import (
    IS_SPACE,
    Utf8,
    to_list_array,
    lengths_to_offsets,
    build_byte_mask,
)

MAX_CACHE_BYTES = 16 * 2**20
CHUNKS_PER_CALL = 512

# Delimits the chunks in one tokenizer call. It contains a split point, so it cannot occur inside a chunk.
_CHUNK_SEPARATOR = "<|next chunk|>"
_PROBE_TEXT = "It's 10:45,  dear\tWorld.\n\n  Caf\u00e9 \u00a0 na\u00efve, e.g. \u4e2d\u6587 ... end \n"

_IS_VISIBLE = build_byte_mask(range(0x21, 0x7F))
_IS_LETTER = build_byte_mask(
    [*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]
)
_IS_PERIOD_OR_COMMA = build_byte_mask(b".,")
# Lead bytes of all UTF-8 characters that any regex dialect treats as whitespace.
_IS_SPACE_LEAD_BYTE = IS_SPACE | build_byte_mask(
    [0x1C, 0x1D, 0x1E, 0x1F, 0xC2, 0xE1, 0xE2, 0xE3]
)


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to the TOKENIZER_DIR environment variable."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"Name the folder that holds {filename}, or set TOKENIZER_DIR")
    return str(Path(directory) / filename)


def prepare_tokenizer(tokenizer: Tokenizer) -> Tokenizer:
    """Configure a tokenizer for ``ChunkEncoder``. Raises ValueError if its tokens can span word boundaries."""
    tokenizer.no_padding()
    tokenizer.no_truncation()
    expected_ids = tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
    tokenizer.add_tokens([AddedToken(_CHUNK_SEPARATOR, normalized=False)])
    if ChunkEncoder(tokenizer).encode(pa.array([_PROBE_TEXT])).to_pylist() != [
        expected_ids
    ]:
        raise ValueError(
            "This tokenizer does not split at white space and punctuation before it merges"
        )
    return tokenizer


class ChunkEncoder:
    """Encodes texts using a tokenizer configured by ``prepare_tokenizer``, without adding special tokens.

    Texts are split into chunks only where the tokenizer's own pattern also splits them, so concatenating the ids of
    the chunks gives the same result as encoding the whole text.
    """

    def __init__(self, tokenizer: Tokenizer):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer
        self._known_chunks = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. ``texts`` must not contain nulls."""
        utf8 = Utf8.of(texts)
        chunks = utf8.cut(_find_safe_split_points(utf8.data))
        ids = self._ids_of(chunks.distinct).take(chunks.index)
        return to_list_array(ids.offsets.to_numpy()[chunks.bounds], ids.values)

    def _ids_of(self, chunks: pa.StringArray) -> pa.ListArray:
        match_indices = pc.index_in(self._known_chunks, chunks)
        hit_indices = match_indices.drop_null().to_numpy()
        miss_indices = np.setdiff1d(
            np.arange(len(chunks)), hit_indices, assume_unique=True
        )
        new_chunks = chunks.take(miss_indices)
        new_ids = self._tokenize(new_chunks.to_pylist())
        all_ids = pa.concat_arrays(
            [self._known_ids.filter(match_indices.is_valid()), new_ids]
        )
        if self._known_chunks.nbytes + self._known_ids.nbytes < MAX_CACHE_BYTES:
            self._known_chunks = pa.concat_arrays([self._known_chunks, new_chunks])
            self._known_ids = pa.concat_arrays([self._known_ids, new_ids])
        return all_ids.take(np.argsort(np.concatenate([hit_indices, miss_indices])))

    def _tokenize(self, chunks: list[str]) -> pa.ListArray:
        flat_ids: list[int] = []
        for start in range(0, len(chunks), CHUNKS_PER_CALL):
            joined_text = (
                _CHUNK_SEPARATOR.join(chunks[start : start + CHUNKS_PER_CALL])
                + _CHUNK_SEPARATOR
            )
            flat_ids += self._tokenizer.encode_batch_fast(
                [joined_text], add_special_tokens=False
            )[0].ids
        ids = np.array(flat_ids, np.int32)
        is_separator = ids == self._tokenizer.token_to_id(_CHUNK_SEPARATOR)
        return to_list_array(
            lengths_to_offsets(np.diff(np.flatnonzero(is_separator), prepend=-1) - 1),
            ids[~is_separator],
        )


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Flag whitespace after a visible character, a space before a word, and a period or comma after a letter."""
    split_mask = np.zeros(len(data), bool)
    split_mask[1:] = (
        _IS_VISIBLE[data[:-1]] & IS_SPACE[data[1:]]
        | _IS_LETTER[data[:-1]] & _IS_PERIOD_OR_COMMA[data[1:]]
    )
    split_mask[:-1] |= (data[:-1] == ord(" ")) & ~_IS_SPACE_LEAD_BYTE[data[1:]]
    return split_mask
