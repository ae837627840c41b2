"""Test byte-level BPE and the token store against reference tokenizers run on unchunked text."""

import base64
import hashlib
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from offerrank.llm import jobs, perfect_hash
from offerrank.llm.byte_bpe import SPLIT_PATTERN, ByteBpe
from offerrank.llm.chunk_encoder import (
    ChunkEncoder,
    prepare_tokenizer,
    resolve_tokenizer_path,
)
from offerrank.llm.token_store import (
    fetch_documents,
    open_token_store,
    read_stored_keys,
    write_token_store,
)
from offerrank.sources.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_document,
    documents,
    make_documents,
    make_edge_case_rows,
)
from tests.support import as_tuples, assert_same_rows, create_partitioned_df

EDGE_CASE_TEXT_STRATEGY = st.text(
    " \n\t\r\x1c\x85\xa0  　.,'sdAΣ1é́中🚗<|-", max_size=30
)


def load_reference_tokenizer(name):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False)


@pytest.fixture(scope="module")
def bpe():
    return ByteBpe.from_rank_file(resolve_tokenizer_path(jobs.BYTE_VOCABULARY))


@pytest.fixture(scope="module")
def by_ranks():
    entries = map(
        bytes.split,
        Path(resolve_tokenizer_path(jobs.BYTE_VOCABULARY)).read_bytes().splitlines(),
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def stored_ids():
    encode = load_reference_tokenizer(jobs.WORD_VOCABULARY)
    return lambda text: [*encode(text).ids, jobs.END_OF_DOCUMENT_ID]


def test_chunking_preserves_token_ids(bpe, by_ranks, stored_ids):
    byte_encoder = ChunkEncoder(bpe.tokenizer)
    word_encoder = ChunkEncoder(
        prepare_tokenizer(
            Tokenizer.from_file(resolve_tokenizer_path(jobs.WORD_VOCABULARY))
        )
    )

    @settings(max_examples=300, deadline=None, database=None, derandomize=True)
    @given(st.lists(EDGE_CASE_TEXT_STRATEGY, min_size=8, max_size=8))
    def check(texts):
        assert byte_encoder.encode(pa.array(texts)).to_pylist() == [
            by_ranks(text) for text in texts
        ]
        assert word_encoder.encode(pa.array(texts)).to_pylist() == [
            stored_ids(text)[:-1] for text in texts
        ]

    check()


def test_rejects_tokenizer_that_merges_across_words():
    with pytest.raises(ValueError, match="white space"):
        prepare_tokenizer(
            Tokenizer(models.BPE({"s": 0, " ": 1, "s ": 2}, [("s", " ")]))
        )


def test_edge_case_rows_match_tiktoken_and_round_trip(spark, bpe, by_ranks):
    rows = make_edge_case_rows()
    encoded_df = bpe.encode(documents(spark, rows), offsets=False)
    assert_same_rows(encoded_df, [(row[0], by_ranks(row[1] or "")) for row in rows])
    assert_same_rows(
        bpe.decode(encoded_df),
        [(row[0], (row[1] or "").encode(), row[1] or "") for row in rows],
    )
    assert bpe.decode(bpe.encode(documents(spark, []))).isEmpty()


def test_offsets_match_tokenizer_including_split_characters(spark, bpe):
    texts = [text for text in EDGE_CASE_TEXTS if "<|next" not in (text or "")]
    for row in bpe.encode(
        documents(spark, make_documents(texts), partitions=1)
    ).collect():
        assert (
            list(zip(row.starts, row.stops))
            == bpe.tokenizer.encode(texts[row.doc_id] or "").offsets
        )


def test_decode_replaces_truncated_character_and_returns_null_for_invalid_ids(
    spark, bpe, by_ranks
):
    id_lists = [by_ranks("a🚗")[:-1], [], None, [64, None], [64, 50_256], [-1], [2**40]]
    decoded_df = bpe.decode(
        create_partitioned_df(
            spark, list(enumerate(id_lists)), "doc_id bigint, ids array<bigint>"
        )
    )
    assert_same_rows(
        decoded_df.select("doc_id", "text"), list(enumerate(["a�", "", *[None] * 5]))
    )


def test_invalid_utf8_is_encoded_as_replacement_character(spark, bpe, by_ranks):
    invalid_utf8_df = spark.sql("SELECT 1 AS doc_id, STRING(X'61FF62') AS text")
    assert bpe.encode(invalid_utf8_df).first().ids == by_ranks("a�b")


def test_byte_bpe_round_trip_job_matches_reference_digests(spark, small_dir, by_ranks):
    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    rows = [
        (row[0], row[1], by_ranks(row[1]))
        for row in as_tuples(read_table(spark, small_dir, jobs.DOCUMENTS))
    ]
    expected = [
        (doc_id, len(ids), digest(" ".join(map(str, ids))), digest(text), len(text))
        for doc_id, text, ids in rows
    ]
    assert_same_rows(jobs.byte_bpe_round_trip(spark, small_dir), expected)


@pytest.mark.parametrize("n_keys", [1, 2, 3, 7, 50_000])
def test_perfect_hash_is_minimal_and_collision_free(n_keys):
    hashes = np.random.default_rng(n_keys).integers(0, 2**64, n_keys, np.uint64)
    pilots = perfect_hash.find_pilots(hashes)[
        perfect_hash.compute_buckets(hashes, n_keys)
    ]
    assert sorted(perfect_hash.compute_slots(hashes, pilots, n_keys)) == list(
        range(n_keys)
    )


def test_token_store_sorts_edge_case_rows_by_id_and_supports_key_lookup(
    spark, stored_ids, tmp_path
):
    rows = make_edge_case_rows() + [make_document(5, "a third of the rows")] * 12
    store_dir = str(tmp_path / "a store")
    tokenizer_path = resolve_tokenizer_path(jobs.WORD_VOCABULARY)
    write_token_store(
        documents(spark, rows),
        store_dir,
        tokenizer_path,
        jobs.END_OF_DOCUMENT_ID,
        keys_per_part=2,
    )
    store = open_token_store(spark, store_dir)
    fetched = sorted(
        fetch_documents(store, read_stored_keys(spark, store)).collect(),
        key=lambda row: row.start,
    )
    id_lists = [np.frombuffer(row.payload, "<u4").tolist() for row in fetched]
    assert_same_rows(
        [(row.doc_id, token_ids) for row, token_ids in zip(fetched, id_lists)],
        [(row[0], stored_ids(row[1])) for row in rows],
    )
    keys = [(row.doc_id is None, row.doc_id or 0, row["copy"]) for row in fetched]
    assert keys == sorted(set(keys)) and [row.start for row in fetched] == [
        0,
        *np.cumsum(list(map(len, id_lists)))[:-1],
    ]

    shard_arrays = [
        np.fromfile(f"{store_dir}/{name}", "<u2") for name, _ in store.shards if name
    ]
    assert len(shard_arrays) > 1 and np.concatenate(shard_arrays).tolist() == [
        token_id for token_ids in id_lists for token_id in token_ids
    ]
    assert [store.get(row.doc_id, row["copy"]).tolist() for row in fetched] == id_lists
    assert store.get(5, 12) is None and all(
        store.get(doc_id) is None for doc_id in range(10, 200)
    )
    lookup_keys_df = create_partitioned_df(
        spark,
        [(5, 11), (5, 11), (5, 12), (6, 0), (5, None)],
        "doc_id bigint, copy bigint",
    )
    assert as_tuples(
        fetch_documents(store, lookup_keys_df).select("doc_id", "copy")
    ) == [(5, 11)]
    with pytest.raises(FileExistsError):
        write_token_store(
            documents(spark, rows), store_dir, tokenizer_path, jobs.END_OF_DOCUMENT_ID
        )


def test_token_store_handles_empty_input_and_ids_above_uint16(spark, tmp_path):
    tokenizer_path = resolve_tokenizer_path(jobs.WORD_VOCABULARY)
    empty_store = write_token_store(
        documents(spark, []), f"{tmp_path}/empty", tokenizer_path, end_id=1
    )
    assert (
        empty_store.get(1) is None
        and fetch_documents(empty_store, read_stored_keys(spark, empty_store)).isEmpty()
    )
    wide_id_store = write_token_store(
        documents(spark, make_documents([""])),
        f"{tmp_path}/wide",
        tokenizer_path,
        end_id=70_000,
    )
    assert wide_id_store.get(0).tolist() == [70_000]


def test_token_store_round_trip_job_matches_reference_offsets_and_checksums(
    spark, small_dir, stored_ids
):
    expected, offset = [], 0
    for doc_id, text, *_ in sorted(
        as_tuples(read_table(spark, small_dir, jobs.DOCUMENTS))
    ):
        ids = np.array(stored_ids(text), "<u4")
        expected.append((doc_id, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert_same_rows(jobs.token_store_round_trip(spark, small_dir), expected)
