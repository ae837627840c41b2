"""Tests for model training, comparison and explainability: holdout accuracy, leakage and brute-force references."""

import time
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.classification import LinearSVC
from pyspark.sql import functions as F
from offerrank.operators import explain
from offerrank.operators.baseline import LogisticBaseline
from offerrank.operators.classifiers import (
    BOOSTING,
    FEATURES_COLUMN,
    FOREST,
    Boosting,
    assemble_features,
    with_probability,
)
from offerrank.sources.scratch import materialize
from offerrank.sources.tables import read_table
from tests import brute_force
from tests.support import as_pandas, as_tuples, create_partitioned_df

SHORT_BOOSTING = BOOSTING.with_length(4)
SMALL_FOREST = replace(FOREST, trees=5, trees_per_part=3, depth=3)


def test_early_stopping_triggers_after_ten_trees_without_improvement():
    find_stopping_iteration = Boosting(patience=10).stalls_at
    assert find_stopping_iteration([0.5] * 10) is None
    assert find_stopping_iteration([0.6, 0.5] + [0.5] * 9) is None
    assert find_stopping_iteration([0.5] * 10 + [0.48]) is None
    assert find_stopping_iteration([0.5 - 1e-12 * i for i in range(50)]) is None
    assert find_stopping_iteration([0.6, 0.5] + [0.51] * 20) == 12
    assert find_stopping_iteration([0.5] * 11 + [0.48]) == 11


def test_baseline_converges_with_collinear_features_and_outliers(spark):
    rng = np.random.default_rng(4)
    normal_feature = rng.normal(size=500)
    heavy_tailed_feature = rng.standard_cauchy(size=500)
    features = np.column_stack(
        [normal_feature, -normal_feature, heavy_tailed_feature, np.zeros(500)]
    )
    labels = (rng.random(500) < brute_force.sigmoid(2 * normal_feature - 2)).astype(int)
    rows = [(i, *features[i], labels[i]) for i in range(500)]
    features_df = create_partitioned_df(
        spark,
        rows,
        "id bigint, a double, b double, c double, d double, response bigint",
    )
    baseline = LogisticBaseline.fit(
        features_df, list("abcd"), dict(enumerate(np.bincount(labels)))
    )
    expected_coefs = brute_force.fit_logistic_regression(features, labels)
    scores = (
        as_pandas(baseline.with_score(features_df)).sort_values("id").propensity_score
    )
    np.testing.assert_allclose(
        scores,
        brute_force.sigmoid(expected_coefs[0] + features @ expected_coefs[1:]),
        rtol=1e-10,
    )


def test_with_probability_falls_back_to_sigmoid_of_margin(spark):
    features_df = create_partitioned_df(
        spark, [(-2.0, 0), (-1.0, 0), (1.0, 1), (3.0, 1)], "x double, label bigint"
    )
    model = LinearSVC(featuresCol=FEATURES_COLUMN, maxIter=3).fit(
        features_df.select("label", assemble_features(["x"]))
    )
    for x, _, score in as_tuples(with_probability(model, features_df, ["x"])):
        assert score == pytest.approx(
            brute_force.sigmoid(model.intercept + model.coefficients[0] * x)
        )


def test_permutation_importance_of_known_scoring_function(spark):
    rng = np.random.default_rng(6)
    strong, weak, ignored = rng.random((3, 3_000))
    labels = (rng.random(3_000) < (3 * strong + weak) / 4).astype(int)
    schema = "strong double, weak double, ignored double, response bigint"
    features_df = create_partitioned_df(
        spark, list(zip(strong, weak, ignored, labels)), schema
    )

    def with_linear_score(df, input_cols):
        return df.withColumn(
            "propensity_score", F.expr(f"(3 * {input_cols[0]} + {input_cols[1]}) / 4")
        )

    importance_pdf = as_pandas(
        explain.permutation_importance(
            with_linear_score, features_df, ["strong", "weak", "ignored"]
        )
    )
    actual = importance_pdf.set_index("feature")
    baseline_pr_auc = brute_force.average_precision(labels, 3 * strong + weak)
    permuted_pr_aucs = [
        brute_force.average_precision(labels, 3 * rng.permutation(strong) + weak)
        for _ in range(10)
    ]
    assert list(actual.sort_values("importance_rank").index) == [
        "strong",
        "weak",
        "ignored",
    ]
    assert list(actual.baseline_pr_auc) == pytest.approx([baseline_pr_auc] * 3)
    assert actual.importance_mean["strong"] == pytest.approx(
        baseline_pr_auc - np.mean(permuted_pr_aucs), abs=0.015
    )
    assert (
        actual.importance_std["strong"]
        > 0
        == actual.importance_mean["ignored"]
        == actual.importance_std["ignored"]
    )
