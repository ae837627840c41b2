"""Byte-level BPE encoding and decoding over Arrow batches, with character offsets, using the ``tokenizers`` library.

Each byte is mapped to a printable character for the model. Decoding inverts that mapping and concatenates all token
bytes before reading them as UTF-8, because one character can span several tokens. No shuffle is required.
"""

import base64
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from offerrank.llm.arrays import (
    Utf8,
    to_list_array,
    lengths_to_offsets,
    offsets_to_group_ids,
    split_text_batches,
)
from offerrank.llm.chunk_encoder import ChunkEncoder, prepare_tokenizer
from offerrank.llm.frames import select_texts

# Standard byte-level pre-tokenization pattern: contractions, letters, digits, other symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def build_byte_to_char_table() -> list[str]:
    """Map each byte to itself if it is printable, non-space Latin-1, else to the next unused character from U+0100."""
    fallback_chars = map(chr, range(256, 512))
    return [
        (
            chr(byte)
            if chr(byte).isprintable() and byte != ord(" ")
            else next(fallback_chars)
        )
        for byte in range(256)
    ]


@dataclass(frozen=True)
class ByteBpe:
    """A byte-level BPE tokenizer. It is broadcast, so executors do not need the vocabulary file."""

    tokenizer: Tokenizer

    @classmethod
    def from_rank_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> "ByteBpe":
        """Load a ``.tiktoken``-style file with one base64 token and its rank per line."""
        entries = (
            line.split() for line in Path(path).read_bytes().splitlines() if line
        )
        return cls.from_ranks(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    @classmethod
    def from_ranks(
        cls, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> "ByteBpe":
        """Build a tokenizer where each token's rank is both its id and the merge priority of any pair that forms it."""
        byte_to_char = build_byte_to_char_table()
        vocabulary = {
            token.decode("latin-1").translate(byte_to_char): rank
            for token, rank in ranks.items()
        }
        if not vocabulary.keys() >= set(byte_to_char):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        merges = [
            (token[:split_index], token[split_index:])
            for token in sorted(vocabulary, key=vocabulary.get)
            for split_index in range(1, len(token))
            if token[:split_index] in vocabulary and token[split_index:] in vocabulary
        ]
        tokenizer = Tokenizer(models.BPE(vocabulary, merges, ignore_merges=True))
        byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        splitter = pre_tokenizers.Split(Regex(pattern), "isolated")
        tokenizer.pre_tokenizer = pre_tokenizers.Sequence([splitter, byte_level])
        return cls(prepare_tokenizer(tokenizer))

    def encode(
        self, docs: DataFrame, offsets: bool = True, round_trip: bool = False
    ) -> DataFrame:
        """Return ``doc_id`` and token ``ids`` for each row, without special tokens. Null or empty text yields no ids.

        With ``offsets``, ``starts`` and ``stops`` hold each token's span in code points; a character split across
        tokens is included in each of their spans. With ``round_trip``, ``decoded`` holds the decoded bytes.
        """
        broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(
            (self.tokenizer, self._token_bytes())
        )

        def encode_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            tokenizer, token_bytes = broadcast_tokenizer.value
            encoder = ChunkEncoder(tokenizer)
            for batch in split_text_batches(batches):
                ids = encoder.encode(batch["text"])
                columns = {"doc_id": batch["doc_id"], "ids": ids}
                if offsets:
                    columns |= _compute_token_spans(batch["text"], ids, token_bytes)
                if round_trip:
                    columns["decoded"] = _concat_token_bytes(ids, token_bytes)
                yield pa.record_batch(columns)

        schema = "doc_id bigint, ids array<int>"
        schema += ", starts array<int>, stops array<int>" if offsets else ""
        schema += ", decoded binary" if round_trip else ""
        return select_texts(docs).mapInArrow(encode_batches, schema)

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Decode ``ids``, returning ``doc_id``, the ``decoded`` bytes and their ``text``.

        An incomplete character, such as one at a window boundary, becomes U+FFFD in ``text``. Both decoded columns
        are null if ``ids`` is null or contains a null or unknown id.
        """
        broadcast_vocab = encoded_df.sparkSession.sparkContext.broadcast(
            self._token_bytes()
        )

        def decode_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "decoded": _concat_token_bytes(
                            batch["ids"], broadcast_vocab.value
                        ),
                    }
                )

        ids_df = encoded_df.selectExpr(
            "BIGINT(doc_id) AS doc_id", "try_cast(ids AS array<int>) AS ids"
        )
        decoded_df = ids_df.mapInArrow(decode_batches, "doc_id bigint, decoded binary")
        return decoded_df.selectExpr("*", "make_valid_utf8(STRING(decoded)) AS text")

    def _token_bytes(self) -> pa.BinaryArray:
        """Return each token's raw bytes, indexed by id, by inverting the byte-to-character table."""
        char_to_byte = {
            ord(char): byte for byte, char in enumerate(build_byte_to_char_table())
        }
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        bytes_by_id = {
            token_id: token.translate(char_to_byte).encode("latin-1")
            for token, token_id in vocabulary.items()
        }
        return pa.array(
            [bytes_by_id.get(token_id) for token_id in range(max(bytes_by_id) + 1)],
            pa.binary(),
        )


def _compute_token_spans(
    texts: pa.Array, ids: pa.ListArray, token_bytes: pa.BinaryArray
) -> dict[str, pa.ListArray]:
    """Compute character spans from token byte lengths, since tokens cover their text without gaps or overlaps."""
    list_offsets = ids.offsets.to_numpy()
    byte_offsets = lengths_to_offsets(
        pc.binary_length(token_bytes).to_numpy()[ids.values.to_numpy()]
    )
    spans = Utf8.of(texts).character_spans(
        offsets_to_group_ids(list_offsets), byte_offsets[:-1], byte_offsets[1:]
    )
    return {
        "starts": to_list_array(list_offsets, spans["start"]),
        "stops": to_list_array(list_offsets, spans["stop"]),
    }


def _concat_token_bytes(
    ids: pa.ListArray, token_bytes: pa.BinaryArray
) -> pa.BinaryArray:
    flat_ids = ids.values.fill_null(-1).to_numpy()
    tokens = token_bytes.take(
        pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(token_bytes)))
    )
    concatenated = pc.binary_join(to_list_array(np.asarray(ids.offsets), tokens), b"")
    return pc.if_else(ids.is_valid(), concatenated, None)
