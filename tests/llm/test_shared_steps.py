"""Tests for connected components, join helpers, tiling and quantile sketches."""

import math
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from offerrank.llm import frames, key_filter, sketches
from offerrank.llm.components import EDGE_SCHEMA, connected_components, union_roots
from offerrank.llm.frames import (
    select_labelled_texts,
    lookup_join,
    sparse_join,
    with_group_aggregates,
)
from offerrank.llm.key_filter import KeyFilter
from offerrank.llm.tiles import assign_blocks, replicate_to_tiles
from offerrank.session import session_setting
from tests.llm.corpus import (
    LABEL_SCHEMA,
    documents,
    find_connected_components,
    make_documents,
)
from tests.support import (
    as_pandas,
    as_tuples,
    assert_same_rows,
    get_query_plan,
    create_partitioned_df,
)


def test_connected_components_handles_chains_stars_and_cycles(spark):
    chain = np.random.default_rng(1).permutation(40).tolist()
    edges = [
        *pairwise(chain),
        *((99, leaf) for leaf in range(50, 90)),
        (90, 91),
        (91, 90),
        (95, 95),
    ]
    expected = find_connected_components(100, edges)
    assert list(union_roots(np.arange(100), *np.array(edges).T)) == expected
    components_df = connected_components(
        create_partitioned_df(spark, edges, EDGE_SCHEMA)
    )
    assert_same_rows(
        components_df,
        [(node, root) for node, root in enumerate(expected) if node != root],
    )


def test_lookup_join_spreads_skewed_key_across_partitions(spark, without_broadcasts):
    skewed_df = spark.range(0, 30_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 7, id) AS key"
    )
    with (
        session_setting(spark, "spark.sql.adaptive.enabled", "false"),
        session_setting(spark, "spark.sql.shuffle.partitions", "40"),
    ):
        joined_df = lookup_join(skewed_df, spark.range(30_000).toDF("key"), "key")
        partition_sizes = as_pandas(joined_df.groupBy(F.spark_partition_id()).count())[
            "count"
        ]
    assert (
        partition_sizes.sum() == 30_000
        and partition_sizes.max() < 5_000
        and "Broadcast" not in get_query_plan(joined_df)
    )


def test_key_filter_has_no_false_negatives_few_false_positives_and_no_shuffle(spark):
    keys_df = spark.range(-50_000, 50_000, 20)
    candidates_df, unmatched_df = KeyFilter.of(keys_df, "id").split(
        spark.range(-50_000, 50_000), "id"
    )
    assert (
        keys_df.subtract(candidates_df).isEmpty()
        and candidates_df.count() < 5_000 + 0.01 * 95_000
    )
    assert candidates_df.count() + unmatched_df.count() == 100_000
    assert "hashpartitioning" not in get_query_plan(candidates_df.union(unmatched_df))


@pytest.mark.parametrize("how", ["inner", "left_anti"])
@pytest.mark.parametrize(
    ("n_details", "max_keys"), [(0, 999), (40, 999), (900, 999), (900, 10)]
)
def test_sparse_join_matches_regular_join_with_empty_or_saturated_filter(
    spark, without_broadcasts, monkeypatch, how, n_details, max_keys
):
    monkeypatch.setattr(key_filter, "MAX_BLOCKS", 16)
    monkeypatch.setattr(frames, "MAX_KEYS", max_keys)
    df = spark.range(3_000).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 50 != 1 THEN id END AS key", "id"
    )
    details_df = spark.range(n_details).selectExpr("id AS key", "-id AS detail")
    assert_same_rows(
        sparse_join(df, details_df, "key", how), df.join(details_df, "key", how)
    )


def test_group_aggregates_spread_skewed_key_across_partitions(spark):
    skewed_df = spark.range(0, 30_000, numPartitions=8).selectExpr(
        "id", "IF(id % 3 = 0, -1, id DIV 3) AS key"
    )
    with session_setting(spark, "spark.sql.adaptive.enabled", "false"):
        actual = as_pandas(
            with_group_aggregates(skewed_df, "key", lowest=F.min("id")).withColumn(
                "task", F.spark_partition_id()
            )
        )
    assert len(actual) == 30_000 and actual.lowest.equals(
        actual.groupby("key").id.transform("min")
    )
    assert actual.task.value_counts().max() < 5_000


def test_select_labelled_texts_drops_conflicting_and_invalid_labels(spark):
    labels = [
        (0, 1, 0),
        (0, 1, 0),
        (1, 1, 0),
        (1, 0, 0),
        (2, None, 0),
        (3, 7, 0),
        (None, 1, 0),
        (4, 0, None),
    ]
    labelled_df = select_labelled_texts(
        documents(spark, make_documents("abcde")),
        create_partitioned_df(spark, labels, LABEL_SCHEMA),
        "quality",
    )
    assert_same_rows(labelled_df, [(0, "a", 1), (4, "e", 0)])


def test_tiles_are_small_and_cover_all_unresolved_pairs(spark):
    members_df = spark.range(90).selectExpr("id AS item", "IF(id < 85, 0L, 1L) AS lot")
    tiles = as_pandas(
        replicate_to_tiles(
            assign_blocks(members_df, "lot", "item", "0.1D", settled="item < 60")
        )
    ).groupby(["lot", "low", "high"])
    pair_counts = Counter(
        pair for _, tile in tiles for pair in combinations(sorted(tile["item"]), 2)
    )
    required_pairs = {
        (low, high)
        for low, high in combinations(range(90), 2)
        if high >= 60 and (low < 85) == (high < 85)
    }
    assert required_pairs <= pair_counts.keys() and tiles.size().max() < 40
    assert sum(high < 60 for _, high in pair_counts) < math.comb(60, 2) / 3


def test_merged_sketches_estimate_quantiles_within_relative_error(spark):
    values = np.append(np.random.default_rng(2).lognormal(0, 3, 2_000), np.zeros(300))
    df = create_partitioned_df(
        spark,
        [(i % 7, value) for i, value in enumerate([*values, None])],
        "day int, x double",
    )
    merged_df = sketches.merge(sketches.build_quantile_sketch(df, ["day"], "x"), [])
    assert_same_rows(merged_df, as_tuples(sketches.build_quantile_sketch(df, [], "x")))
    count, *estimates = sketches.estimate_quantiles(
        merged_df, [], low=0.1, middle=0.5, top=1.0
    ).first()
    expected = np.quantile(values, [0.1, 0.5, 1.0], method="inverted_cdf")
    assert count == len(values) and estimates == pytest.approx(
        expected, rel=sketches.RELATIVE_ERROR
    )
