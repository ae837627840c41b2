"""Tests that splits, folds and samples are exactly sized, unbiased and independent of row order and partitioning."""

from collections import Counter
from fractions import Fraction

import pytest

from offerrank.operators import sampling
from offerrank.operators.sampling import StratifiedSplit
from offerrank.session import create_local_dataframe
from offerrank.sources.tables import read_labelled, read_table
from tests.support import (
    as_tuples,
    assert_same_rows,
    get_query_plan,
    create_partitioned_df,
)

CUSTOMERS_SQL = "SELECT id, max(response) AS response FROM train_customers WHERE response IN (0, 1) GROUP BY id"


@pytest.mark.parametrize(
    ("sizes", "quotas"),
    [
        ({0: 334_399, 1: 46_710}, {0: 66_880, 1: 9_342}),
        ({0: 7, 1: 4}, {0: 2, 1: 1}),
        ({0: 4, 1: 2}, {0: 1, 1: 1}),
        ({1: 1}, {1: 1}),
        ({}, {}),
    ],
)
def test_holdout_counts_use_largest_remainder_method(sizes, quotas):
    assert sampling.allocate_holdout_counts(sizes, Fraction(1, 5)) == quotas


def test_assignment_does_not_depend_on_row_order_or_partitions(spark, small_dir):
    labelled_df = read_labelled(spark, small_dir)
    assignments = as_tuples(StratifiedSplit.fit(labelled_df).assignment())
    assert_same_rows(
        StratifiedSplit.fit(
            labelled_df.repartition(7).sortWithinPartitions("age")
        ).assignment(),
        assignments,
    )
    assert set(as_tuples(StratifiedSplit.fit(labelled_df, seed=1).assignment())) != set(
        assignments
    )
    fold_sizes = Counter(
        fold for _, _, split_name, fold in assignments if split_name == "fit"
    )
    assert max(fold_sizes.values()) - min(fold_sizes.values()) <= 1


def test_ids_with_conflicting_labels_stay_in_one_split_without_shuffle(spark):
    rows = [(customer_id, 0) for customer_id in range(600)] + [
        (customer_id, 1) for customer_id in range(0, 600, 3)
    ]
    labelled_df = create_local_dataframe(spark, rows, "id bigint, response bigint")
    split = StratifiedSplit.fit(labelled_df)
    assigned_df = split.transform(labelled_df)
    assert "hashpartitioning" not in get_query_plan(assigned_df)
    assert_same_rows(
        assigned_df.drop("response").distinct(),
        as_tuples(split.assignment().drop("response")),
    )
    assert_same_rows(assigned_df.select("id", "response"), rows)


def test_bounded_sample_selects_duplicate_rows_with_equal_probability(spark):
    rows = [(i, None) for i in range(4_000)] + [(None, 0)] * 2_000
    sample = as_tuples(
        sampling.bounded_sample(
            create_partitioned_df(spark, rows, "a bigint, b bigint"), 1_500
        )
    )
    assert len(sample) == 1_500 and not Counter(sample) - Counter(rows)
    assert sample.count((None, 0)) / 1_500 == pytest.approx(1 / 3, abs=0.04)
    assert_same_rows(
        sampling.bounded_sample(
            create_partitioned_df(spark, rows[::-1], "a bigint, b bigint", 5), 1_500
        ),
        sample,
    )
