"""Tests for ranks, deciles, running totals and quantiles against in-memory reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from offerrank.functions.campaign import decile_from_rank_sql
from offerrank.operators import ordering
from offerrank.operators.deciles import with_deciles, with_score_ranks
from offerrank.operators.joins import find_hot_keys, salted_join
from offerrank.operators.quantiles import (
    column_quantiles,
    exact_quantiles,
    summarize_outliers,
)
from offerrank.session import session_setting
from tests import brute_force
from tests.support import (
    as_tuples,
    assert_same_rows,
    get_query_plan,
    create_partitioned_df,
)

SCHEMA = "batch string, id bigint, propensity_score double"


@pytest.fixture(scope="module")
def rows():
    """Return skewed groups with a null group key, many tied scores and one duplicated row making up a third of the data."""
    rng = random.Random(3)
    sizes = {"large": 3_000, None: 400, "": 12, "five": 5, "one": 1}
    random_rows = [
        (batch, rng.randrange(-(2**63), 2**63), rng.choice([0.0, 0.25, rng.random()]))
        for batch, size in sizes.items()
        for _ in range(size)
    ]
    return random_rows + [("large", 7, 0.6)] * 1_700


def compute_reference_ranks(rows):
    batches = defaultdict(list)
    for row in sorted(rows, key=lambda row: (-row[2], row[1])):
        batches[row[0]].append(row)
    return [
        (*row, rank, brute_force.decile(rank, len(batch)))
        for batch in batches.values()
        for rank, row in enumerate(batch, start=1)
    ]


def test_ranks_within_groups(spark, rows, monkeypatch):
    monkeypatch.setattr(ordering, "COPIES_PER_BLOCK", 300)
    assert_same_rows(
        with_score_ranks(create_partitioned_df(spark, rows, SCHEMA), groups=["batch"]),
        compute_reference_ranks(rows),
    )


@pytest.mark.parametrize("large", [False, True])
def test_deciles_match_full_sort_reference(spark, rows, large, request):
    if large:
        request.getfixturevalue("nothing_is_small")
    expected = [(*row, decile) for *row, _, decile in compute_reference_ranks(rows)]
    assert_same_rows(
        with_deciles(create_partitioned_df(spark, rows, SCHEMA), groups=["batch"]),
        expected,
    )


def test_deciles_avoid_shuffle_when_no_duplicates_span_a_boundary(spark):
    scored_df = spark.range(1_234).selectExpr("id", "id % 7 / 7 AS propensity_score")
    assert "Exchange" not in get_query_plan(with_deciles(scored_df))


@pytest.mark.parametrize("ranking", [with_score_ranks, with_deciles])
def test_ranking_spreads_duplicate_rows_across_partitions(spark, ranking):
    skewed_id_expr = "IF(id % 3 = 0, 0, id)"
    scored_df = spark.range(300_000).selectExpr(
        f"{skewed_id_expr} AS id", f"{skewed_id_expr} % 1000 / 1000 AS propensity_score"
    )
    partition_counts_df = (
        ranking(scored_df).filter("id = 0").groupBy(F.spark_partition_id()).count()
    )
    counts = [count for _, count in as_tuples(partition_counts_df)]
    assert sum(counts) == 100_000
    assert max(counts) <= 50_000 or spark.sparkContext.defaultParallelism < 4


def test_decile_formula_matches_reference_for_small_groups(spark):
    ranks_df = spark.range(1, 200).selectExpr(
        "id AS size", "explode(sequence(1L, id)) AS rank"
    )
    for size, rank, decile in as_tuples(
        ranks_df.selectExpr("*", decile_from_rank_sql("rank", "size"))
    ):
        assert decile == brute_force.decile(rank, size)
    assert brute_force.deciles(5) == [1, 3, 5, 8, 10]
    assert Counter(brute_force.deciles(12)).most_common(2) == [(1, 2), (10, 2)]


def test_running_totals(spark):
    rng = random.Random(5)
    rows = [(f"key {i:04}", rng.randrange(10)) for i in range(1_500)]
    totals = list(accumulate(amount for _, amount in rows))
    actual_df = ordering.with_running_totals(
        create_partitioned_df(spark, rows, "key string, amount bigint"),
        ["key"],
        ["amount"],
    )
    assert_same_rows(
        actual_df,
        [
            (*row, running_total, totals[-1])
            for row, running_total in zip(rows, totals, strict=True)
        ],
    )


def test_grouped_quantiles_match_numpy(spark, rows):
    probabilities = {"lowest": 0.0, "q1": 0.25, "odd": 0.913, "highest": 1.0}
    actual_df = exact_quantiles(
        create_partitioned_df(spark, rows, SCHEMA),
        "propensity_score",
        probabilities,
        ["batch"],
    )
    expected = [
        (
            batch,
            *np.quantile(
                [row[2] for row in rows if row[0] == batch],
                list(probabilities.values()),
            ).tolist(),
        )
        for batch in {row[0] for row in rows}
    ]
    assert_same_rows(actual_df, expected)


def test_quantiles_interpolate_and_ignore_non_finite_values(spark):
    df = create_partitioned_df(
        spark,
        [(value,) for value in (4, 1, None, np.nan, 3, np.inf, 2)],
        "premium double",
    )
    assert column_quantiles(df, "premium", [0.25, 0.5, 0.75]) == [1.75, 2.5, 3.25]


def test_values_on_iqr_fences_are_not_outliers(spark):
    premiums = [
        1_912.0,
        1_912.5,
        24_405.0,
        30_000.0,
        31_000.0,
        32_000.0,
        39_400.0,
        61_892.5,
        61_893.0,
    ]
    summary = summarize_outliers(
        create_partitioned_df(spark, [(value,) for value in premiums], "x double"),
        "x",
        "x",
    ).first()
    assert (summary.lower_fence, summary.upper_fence, summary.outlier_count) == (
        1_912.5,
        61_892.5,
        2,
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join_and_spreads_hot_key(
    spark, nothing_is_small, how
):
    skewed_df = spark.range(0, 9_000, numPartitions=6).selectExpr(
        "IF(id % 3 = 0, -1, id) AS id"
    )
    details_df = spark.range(-2, 4_000).selectExpr(
        "id", "explode(array('a', 'b')) AS detail"
    )
    hot_keys = find_hot_keys(skewed_df, "id")
    assert hot_keys == [-1]
    joined_df = salted_join(skewed_df, details_df, "id", hot_keys, how)
    assert_same_rows(joined_df, as_tuples(skewed_df.join(details_df, "id", how)))
    with session_setting(spark, "spark.sql.adaptive.enabled", "false"):
        key_partitions = as_tuples(joined_df.select("id", F.spark_partition_id()))
    assert (
        len({partition_id for key, partition_id in key_partitions if key == -1}) > 1
        or spark.sparkContext.defaultParallelism < 4
    )
