"""Test near-duplicate vector detection against a brute-force all-pairs comparison."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from offerrank.llm import jobs, vector_cells
from offerrank.llm.embeddings import find_near_duplicate_vectors
from offerrank.llm.vector_cells import CellConfig, assign_cells
from tests.llm.corpus import find_connected_components
from tests.support import as_pandas, assert_same_rows, create_partitioned_df

SCHEMA = "vec_id bigint, embedding array<double>"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_vectors_at_cosine(rng, vectors, cosine):
    """Return random unit vectors with exactly the given cosine similarity to ``vectors``."""
    noise = rng.normal(size=vectors.shape)
    return cosine * vectors + np.sqrt(1 - cosine**2) * l2_normalize(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )


def get_actual_and_expected_duplicates(spark, vectors, **options):
    df = create_partitioned_df(spark, list(enumerate(vectors.tolist())), SCHEMA)
    expected_links = l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.95
    np.fill_diagonal(expected_links, False)
    return (
        as_pandas(find_near_duplicate_vectors(df, **options)).sort_values("vec_id"),
        expected_links,
    )


def assign_vectors_to_cells(spark, vectors, config):
    df = create_partitioned_df(
        spark, list(enumerate(vectors.tolist())), "key bigint, embedding array<double>"
    )
    return as_pandas(
        assign_cells(df.selectExpr("*", "1L AS copies"), 0.95, config)
    ).sort_values("key")


@pytest.mark.parametrize("sample_values", [2**23, 64 * 1_000], ids=["whole", "sampled"])
def test_high_recall_at_threshold_with_no_false_positives(spark, sample_values):
    rng = np.random.default_rng(3)
    base = l2_normalize(rng.normal(size=(3_000, 64)))
    vectors = np.vstack(
        [
            base,
            make_vectors_at_cosine(rng, base[:2_000], 0.950001),
            7 * make_vectors_at_cosine(rng, base[2_000:], 0.949999),
        ]
    )
    actual, expected_links = get_actual_and_expected_duplicates(
        spark, vectors, plan=CellConfig(sample_values=sample_values)
    )
    assert (
        actual.n_links <= expected_links.sum(axis=1)
    ).all() and actual.n_links.sum() / expected_links.sum() > 0.98


def test_large_cluster_link_counts_are_exact_across_blocks(spark, without_broadcasts):
    rng = np.random.default_rng(4)
    base = l2_normalize(rng.normal(size=(600, 32)))
    cluster = make_vectors_at_cosine(rng, np.repeat(base[:1], 300, axis=0), 0.973)
    actual, expected_links = get_actual_and_expected_duplicates(
        spark, np.vstack([base, cluster, cluster[:20], base[5:9]]), block_vectors=100
    )
    assert list(actual.n_links) == list(expected_links.sum(axis=1))
    assert list(actual.component_id) == find_connected_components(
        len(expected_links), zip(*np.nonzero(expected_links))
    )
    assert actual.kept.equals(actual.vec_id == actual.component_id)


def test_dense_cluster_forms_one_core_and_keeps_links_to_neighbors(spark):
    rng = np.random.default_rng(5)
    base = l2_normalize(rng.normal(size=(600, 32)))
    dense_cluster, neighbors = (
        make_vectors_at_cosine(rng, np.repeat(base[:1], size, axis=0), cosine)
        for size, cosine in ((400, 0.995), (30, 0.955))
    )
    vectors = np.vstack([base, dense_cluster, neighbors, dense_cluster[:5]])
    actual, expected_links = get_actual_and_expected_duplicates(
        spark, vectors, block_vectors=100
    )
    assert list(actual.n_links) == list(expected_links.sum(axis=1))
    assert list(actual.component_id) == find_connected_components(
        len(expected_links), zip(*np.nonzero(expected_links))
    )
    assert (
        assign_vectors_to_cells(spark, vectors, CellConfig())
        .core[600:1_000]
        .value_counts()
        .max()
        == 400
    )


def test_links_all_similar_pairs_that_share_a_cell(spark):
    rng = np.random.default_rng(6)
    base = l2_normalize(rng.normal(size=(4_000, 16)))
    vectors = np.vstack([base, make_vectors_at_cosine(rng, base[:1_000], 0.96)])
    config = CellConfig(3, sample_values=16 * 200)
    actual, expected_links = get_actual_and_expected_duplicates(
        spark, vectors, plan=config
    )
    assert (
        actual.n_links <= expected_links.sum(axis=1)
    ).all() and actual.n_links.sum() / expected_links.sum() > 0.97
    df = create_partitioned_df(spark, list(enumerate(vectors.tolist())), SCHEMA)
    assigned_df = assign_cells(
        df.selectExpr("xxhash64(embedding) AS key", "embedding", "1L AS copies"),
        0.95,
        config,
    )
    cells_by_vector = {
        tuple(row.embedding): set(row.cells) for row in assigned_df.collect()
    }
    cells = [cells_by_vector[tuple(vector)] for vector in vectors.tolist()]
    linked_ids = [
        left
        for left, right in zip(*np.nonzero(expected_links))
        if cells[left] & cells[right]
    ]
    assert list(actual.n_links) == list(np.bincount(linked_ids, minlength=len(vectors)))


def test_finds_all_links_in_oversized_cell(spark, monkeypatch):
    monkeypatch.setattr(vector_cells, "_first_centres", lambda *_: {64: np.eye(1, 64)})
    rng = np.random.default_rng(7)
    base = l2_normalize(rng.normal(size=(8_500, 64)))
    df = create_partitioned_df(
        spark,
        list(
            enumerate(
                np.vstack([base, make_vectors_at_cosine(rng, base, 0.950001)]).tolist()
            )
        ),
        SCHEMA,
    )
    assert as_pandas(
        find_near_duplicate_vectors(df)
    ).n_links.value_counts().to_dict() == {1: 17_000}


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ] * 2
    valid_rows = [
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (21, [1e300, 1e298]),
        (None, [1e-320, 0.0]),
        (22, [1.0]),
        (23, [-1.0, 0.0]),
    ]
    df = create_partitioned_df(
        spark, [*enumerate(invalid_vectors), *valid_rows], SCHEMA
    )
    extra_columns = {
        name: F.lit("extra") for name in ("key", "copies", "cell", "n_links", "kept")
    }
    expected_linked = [
        (20, 3, 20, True),
        (20, 3, 20, True),
        (21, 3, 20, False),
        (None, 3, 20, False),
    ]
    expected_singletons = [
        (vec_id, 0, vec_id, True) for vec_id in [*range(len(invalid_vectors)), 22, 23]
    ]
    assert_same_rows(
        find_near_duplicate_vectors(df.withColumns(extra_columns)),
        expected_linked + expected_singletons,
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(
        create_partitioned_df(spark, [], SCHEMA)
    ).isEmpty()


def test_embedding_groups_job_returns_one_row_per_vector(spark, small_dir):
    groups_df = jobs.embedding_groups(spark, small_dir)
    assert groups_df.dtypes == [
        ("vec_id", "bigint"),
        ("n_links", "bigint"),
        ("component_id", "bigint"),
        ("kept", "boolean"),
    ]
    assert (
        groups_df.count()
        == spark.read.parquet(f"{small_dir}/embeddings.parquet").count()
    )
