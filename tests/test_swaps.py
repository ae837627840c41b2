"""Tests that permutation importance from shared tree traversals matches scoring each variant separately."""

from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
import pytest

from offerrank.operators.classifiers import (
    BOOSTING,
    FOREST,
    balanced_examples,
    flatten_forest,
    with_probability,
)
from offerrank.operators.explain import permutation_importance
from offerrank.operators.model_inputs import MODEL_INPUTS
from offerrank.operators.sampling import class_sizes
from tests.support import as_tuples, assert_same_rows

SMALL_FOREST = replace(FOREST, trees=3, trees_per_part=2, rows_per_leaf=20)


@pytest.mark.parametrize("candidate", [SMALL_FOREST, BOOSTING.with_length(4)])
def test_shared_traversal_importance_matches_per_variant_scoring(spark, candidate):
    rng = np.random.default_rng(5)
    features = rng.integers(0, 50, (len(MODEL_INPUTS), 1_500)) + 0.0
    labels = (rng.random(1_500) < (features[0] % 20 + features[4]) / 100).astype(int)
    columns = {
        "id": np.arange(1_500),
        "response": labels,
        **dict(zip(MODEL_INPUTS, features)),
    }
    features_df = spark.createDataFrame(pa.table(columns))
    with balanced_examples(features_df, class_sizes(features_df)) as examples:
        model = candidate.fit(examples)
    compute_importance = partial(
        permutation_importance, partial(with_probability, model), features_df, repeats=2
    )
    expected = as_tuples(compute_importance())
    assert_same_rows(compute_importance(forest=flatten_forest(spark, model)), expected)
    assert sum(importance > 0 for _, importance, *_ in expected) > 2
