"""Test SimHash fingerprints, the Gray code index and near-duplicate groups against brute-force references."""

import numpy as np
import pytest
import xxhash

from offerrank.llm import jobs
from offerrank.llm.gray_index import GrayIndex, gray_rank
from offerrank.llm.simhash import (
    drop_near_duplicates,
    build_fingerprint_edges,
    find_near_duplicate_groups,
)
from offerrank.sources.tables import read_table
from tests.llm.corpus import (
    make_document,
    documents,
    replace_words,
    find_connected_components,
    make_documents,
    make_edge_case_rows,
    prose,
    add_extra_columns,
    words_in,
)
from tests.support import as_tuples, assert_same_rows, create_partitioned_df


def compute_reference_fingerprint(text):
    words = words_in(
        "".join(char.lower() if "A" <= char <= "Z" else char for char in text or "")
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def close_pairs(fingerprints, max_distance):
    fingerprints = np.array(fingerprints, np.uint64)
    return list(
        zip(
            *np.nonzero(
                np.triu(
                    np.bitwise_count(fingerprints[:, None] ^ fingerprints)
                    <= max_distance,
                    1,
                )
            )
        )
    )


def compute_reference_groups(rows):
    fingerprints = [compute_reference_fingerprint(row[1]) for row in rows]
    roots = find_connected_components(len(rows), close_pairs(fingerprints, 2))
    min_id_by_root = {}
    for doc_id, root in sorted(
        (row[0], root) for row, root in zip(rows, roots) if row[0] is not None
    ):
        min_id_by_root.setdefault(root, doc_id)
    return [
        (row[0], fingerprint, min_id_by_root.get(root))
        for row, fingerprint, root in zip(rows, fingerprints, roots)
    ]


def make_clustered_fingerprints(count, n_clusters):
    rng = np.random.default_rng(count)
    fingerprints = rng.choice(rng.integers(0, 2**64, n_clusters, np.uint64), count)
    for _ in range(4):
        fingerprints ^= rng.integers(0, 2, count, np.uint64) << rng.integers(
            0, 64, count, np.uint64
        )
    return fingerprints


def test_gray_rank_inverts_gray_code():
    ranks = make_clustered_fingerprints(100, 100)
    assert list(gray_rank(ranks ^ (ranks >> np.uint64(1)))) == list(ranks)


@pytest.mark.parametrize(
    ("count", "distance"), [(0, 2), (1, 2), (5, 64), (3_000, 0), (3_000, 2), (3_000, 5)]
)
def test_index_finds_exactly_the_pairs_within_hamming_distance(count, distance):
    fingerprints = make_clustered_fingerprints(count, 40)
    actual = [
        tuple(sorted(pair))
        for left, right in GrayIndex(fingerprints).close_pairs(distance)
        for pair in zip(left, right)
    ]
    assert sorted(actual) == close_pairs(fingerprints, distance)


def test_index_stores_each_fingerprint_bit_in_exactly_one_ancestor_node():
    index = GrayIndex(make_clustered_fingerprints(500, 5))
    positions = np.arange(500)
    assert (
        sum(
            np.bitwise_count(level.masks[positions // level.span])
            for level in index.levels
        )
        == 64
    ).all()
    assert (
        sum(level.patterns[positions // level.span] for level in index.levels)
        == index.codes
    ).all()
    assert np.bitwise_count(index.levels[-1].masks).mean() < 10


@pytest.mark.parametrize(("distance", "shard_size"), [(2, 200), (3, 100_000)])
def test_edges_preserve_components_when_oversized_buckets_are_split(
    spark, distance, shard_size
):
    fingerprints = np.unique(make_clustered_fingerprints(2_500, 1))
    index_by_fingerprint = {
        fingerprint: i
        for i, fingerprint in enumerate(fingerprints.view(np.int64).tolist())
    }
    edges = as_tuples(
        build_fingerprint_edges(
            create_partitioned_df(
                spark, list(zip(index_by_fingerprint)), "fingerprint bigint"
            ),
            distance,
            shard_size,
        )
    )
    actual = find_connected_components(
        len(fingerprints),
        ((index_by_fingerprint[src], index_by_fingerprint[dst]) for src, dst in edges),
    )
    assert actual == find_connected_components(
        len(fingerprints), close_pairs(fingerprints, distance)
    )


def test_edge_case_groups_match_brute_force(spark, without_broadcasts):
    rows = make_edge_case_rows() + make_documents(
        replace_words(prose("base", 600), position) for position in range(0, 600, 20)
    )
    actual = as_tuples(
        find_near_duplicate_groups(documents(spark, rows)).select(
            "doc_id", "fingerprint", "component_id"
        )
    )
    assert_same_rows(
        [
            (doc_id, fingerprint % 2**64, component_id)
            for doc_id, fingerprint, component_id in actual
        ],
        compute_reference_groups(rows),
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text, other_text = prose(1), prose(2)
    expected = [
        make_document(1, text, "de"),
        make_document(1, other_text),
        make_document(None, prose(3)),
        make_document(4, None),
    ]
    duplicates = [
        make_document(1, text, "en"),
        make_document(1, text, "de"),
        make_document(2, text.upper()),
        make_document(None, other_text),
        make_document(5, " "),
    ]
    assert_same_rows(
        drop_near_duplicates(documents(spark, duplicates + expected + expected[2:3])),
        add_extra_columns(expected),
    )


def test_empty_input_returns_empty_result_with_same_schema(spark):
    docs_df = documents(spark, [])
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.isEmpty() and deduplicated_df.dtypes == docs_df.dtypes


def test_simhash_groups_job_matches_brute_force(spark, medium_dir):
    expected = compute_reference_groups(
        as_tuples(read_table(spark, medium_dir, jobs.DOCUMENTS))
    )
    assert_same_rows(
        jobs.simhash_groups(spark, medium_dir),
        [
            (doc_id, f"{fingerprint:016x}", component_id)
            for doc_id, fingerprint, component_id in expected
        ],
    )
