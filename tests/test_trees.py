"""Test tree training against brute-force and MLlib baselines, and check its stage counts and storage use."""

import uuid
from contextlib import closing
from dataclasses import replace
from itertools import islice

import numpy as np
import pyarrow as pa
import pytest
from pyspark import RDD
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier

from offerrank.operators.classifiers import (
    BOOSTING,
    FEATURES_COLUMN,
    FOREST,
    LOGISTIC,
    WEIGHT,
    Boosting,
    balanced_examples,
    with_probability,
)
from offerrank.operators.model_inputs import MODEL_INPUTS
from offerrank.operators.sampling import class_sizes
from offerrank.schema import SCORE
from offerrank.session import run_concurrently
from offerrank.trees import bins, boosting, forest, nodes
from tests import brute_force
from tests.support import as_pandas, executed_plans

COLUMN_PARAMS = {
    "featuresCol": FEATURES_COLUMN,
    "labelCol": "response",
    "weightCol": WEIGHT,
}


@pytest.fixture(scope="module")
def matrix(spark):
    """Build a feature matrix with cardinalities from 2 to 1,000; the label depends on the first three features."""
    rng = np.random.default_rng(3)
    features = (
        rng.integers(
            0,
            np.resize([1_000, 2, 40, 5], len(MODEL_INPUTS)),
            (4_000, len(MODEL_INPUTS)),
        ).T
        + 1.0
    )
    labels = rng.random(4_000) < brute_force.sigmoid(
        features[0] / 250 + features[1] * (features[2] > 20) - 4
    )
    columns = {
        "id": np.arange(4_000),
        "response": labels.astype(int),
        **dict(zip(MODEL_INPUTS, features.copy())),
    }
    return spark.createDataFrame(pa.table(columns)).repartition(3)


@pytest.fixture(scope="module")
def examples(matrix):
    with balanced_examples(matrix, class_sizes(matrix)) as training_set:
        yield training_set


def predict_scores(model, matrix):
    return (
        as_pandas(with_probability(model, matrix)).sort_values("id")[SCORE].to_numpy()
    )


def count_stages_per_job(spark, action):
    """Run `action` and return the number of executed (non-skipped) stages in each Spark job it triggers."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = [
        map(tracker.getStageInfo, tracker.getJobInfo(job).stageIds)
        for job in tracker.getJobIdsForGroup(job_group)
    ]
    return [
        sum(stage.numCompletedTasks > 0 for stage in stages if stage) for stages in jobs
    ]


def test_deep_tree_leaf_counts_match_bootstrap_sample(examples, monkeypatch):
    monkeypatch.setattr(forest, "ROWS_PER_BLOCK", 500)
    binned = examples.binned(32)
    (tree,) = forest.fit_forest_trees(
        binned.parts, binned.sizes, examples.weights, [7], depth=9, rows_per_leaf=5
    )
    feature_bins, _, _, sampling_keys = map(np.hstack, zip(*binned.parts.collect()))
    sample_counts = np.searchsorted(
        forest._POISSON_CDF_THRESHOLDS, bins.hash_sampling_keys(sampling_keys, 7)
    )
    leaf_sizes = np.zeros(len(tree))
    max_depth = 0
    for row, sample_count in zip(feature_bins.T, sample_counts):
        node = depth = 0
        while node in nodes.get_split_nodes(tree):
            node = tree["left"][node] + (row[tree["input"][node]] > tree["bin"][node])
            depth = depth + 1
        leaf_sizes[node] += sample_count
        max_depth = max(max_depth, depth)
    assert (len(sample_counts), max_depth) == (4_000, 9) and (
        sample_counts.mean(),
        sample_counts.var(),
    ) == pytest.approx((1, 1), abs=0.1)
    assert (
        tree["totals"][leaf_sizes > 0, 0] == leaf_sizes[leaf_sizes > 0]
    ).all() and leaf_sizes[leaf_sizes > 0].min() >= 5


def test_forest_scores_match_mllib_within_sampling_noise(matrix, examples):
    mllib_forest = RandomForestClassifier(
        **COLUMN_PARAMS, numTrees=100, maxDepth=7, minInstancesPerNode=60, seed=1
    )
    custom_forest = replace(FOREST, trees=100, trees_per_part=100, depth=7)
    expected = predict_scores(mllib_forest.fit(examples.rows), matrix)
    actual = predict_scores(custom_forest.fit(examples), matrix)
    assert (
        np.corrcoef(expected, actual)[0, 1] > 0.97
        and np.abs(expected - actual).mean() < 0.04
    )


def test_boosting_scores_match_mllib(matrix, examples):
    mllib_gbt = GBTClassifier(
        **COLUMN_PARAMS, maxIter=6, stepSize=0.06, minInstancesPerNode=20, maxBins=255
    )
    expected = predict_scores(mllib_gbt.fit(examples.rows), matrix)
    np.testing.assert_allclose(
        predict_scores(BOOSTING.with_length(6).fit(examples), matrix),
        expected,
        atol=1e-9,
    )


def test_boosting_runs_one_stage_per_tree_level(spark, examples):
    def count_stages(rounds):
        return sum(
            count_stages_per_job(
                spark, lambda: Boosting(rounds=rounds, depth=3).fit(examples)
            )
        )

    assert count_stages(8) - count_stages(1) <= 7 * 3 + 2


def test_early_stopping_does_not_refit_trees(spark, examples):
    early_stopping = Boosting(
        rounds=9, learning_rate=0.001, depth=2, patience=9, trial_rounds=8
    )
    baseline_job_count = len(
        count_stages_per_job(spark, lambda: early_stopping.with_length(9).fit(examples))
    )
    assert (
        len(count_stages_per_job(spark, lambda: early_stopping.fit(examples)))
        < baseline_job_count + 8
    )


def test_training_examples_are_not_cached(matrix):
    with balanced_examples(matrix, class_sizes(matrix)) as training_set:
        assert training_set.rows.count() == 4_000 and not training_set.rows.is_cached


def test_trees_are_independent_of_task_count_and_concurrent_fits(
    spark, matrix, examples, monkeypatch
):
    small_forest = replace(FOREST, trees=2, depth=3)
    small_gbt = Boosting(rounds=3, depth=2, subsample=0.85)
    sequential_scores = [
        predict_scores(estimator.fit(examples), matrix)
        for estimator in (small_forest, small_gbt)
    ]
    monkeypatch.setattr(bins, "MIN_ROWS_PER_TASK", 800)
    concurrent_models = run_concurrently(
        spark, lambda: small_forest.fit(examples), lambda: small_gbt.fit(examples)
    )
    np.testing.assert_array_equal(
        [predict_scores(model, matrix) for model in concurrent_models],
        sequential_scores,
    )


def test_checkpointing_preserves_scores_and_leaks_no_cached_rdds(
    spark, matrix, examples, monkeypatch
):
    estimator = Boosting(rounds=5, depth=2)
    get_persistent_rdds = spark.sparkContext._jsc.getPersistentRDDs
    expected = predict_scores(estimator.fit(examples), matrix)
    initial_rdd_ids = set(get_persistent_rdds())
    monkeypatch.setattr(boosting, "TREES_PER_CHECKPOINT", 2)
    np.testing.assert_array_equal(
        predict_scores(estimator.fit(examples), matrix), expected
    )
    assert set(get_persistent_rdds()) <= initial_rdd_ids


def test_logistic_fit_does_not_shuffle(spark, examples):
    class_counts = class_sizes(examples.rows)
    with executed_plans(spark) as plans, balanced_examples(
        examples.rows, class_counts
    ) as training_set:
        LOGISTIC.fit(training_set)
    assert plans and "Exchange" not in "".join(plans)


@pytest.mark.parametrize("depth", [1, 5, 9])
def test_bundle_bitmask_lookup_matches_tree_traversal(examples, depth):
    binned = examples.binned(32)
    with closing(
        boosting.fit_boosted_trees(
            binned.parts, binned.sizes, examples.weights, 4_000, 1, depth, 1, 1
        )
    ) as rounds:
        tree, *_ = next(rounds)
    partition = binned.parts.first()
    bundles, (_, codes, sampling_keys, _) = boosting._init_partition_state(
        partition, with_lots=False
    )
    row_nodes = nodes.route_rows_to_nodes(tree, partition[0], codes.shape[1]).tolist()
    for target_nodes in (sorted(set(row_nodes)), sorted(set(row_nodes))[::3]):
        actual = boosting._slots(
            boosting._index_bitmasks_by_code(
                nodes.build_node_bitmasks(tree, np.array(target_nodes)), bundles
            ),
            codes,
        )
        expected = [
            target_nodes.index(node) if node in target_nodes else len(target_nodes)
            for node in row_nodes
        ]
        assert (
            np.minimum(actual, len(target_nodes)).tolist() == expected
            and sampling_keys is None
        )


def test_margins_are_persisted_periodically_without_changing_trees_or_losses(
    examples, monkeypatch
):
    binned = examples.binned(32, "id % 10 = 0")
    persist_calls = []
    original_persist = RDD.persist
    monkeypatch.setattr(
        RDD,
        "persist",
        lambda rdd, level: persist_calls.append(level) or original_persist(rdd, level),
    )

    def fit_nine_rounds():
        fit_args = (examples.weights, examples.count, 0.3, 2, 5, 0.85)
        with closing(
            boosting.fit_boosted_trees(binned.parts, binned.sizes, *fit_args)
        ) as rounds:
            return [(tree.tobytes(), loss) for tree, _, loss in islice(rounds, 9)]

    actual = fit_nine_rounds()
    assert len(persist_calls) == 3
    monkeypatch.setattr(boosting, "TREES_PER_STATE", 1)
    assert actual == fit_nine_rounds()
