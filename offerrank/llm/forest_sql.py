"""Fit a random forest with MLlib and compile it to a single SQL expression.

Unlike a model's ``transform``, an expression can score array elements in place, which avoids exploding, shuffling and
re-aggregating them.
"""

import json
from collections.abc import Sequence

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Row, SparkSession

from offerrank.schema import SEED
from offerrank.sources.scratch import scratch_folder

TRAINING_PARTITIONS = 4

_TREES_SCHEMA = "array<array<struct<input: int, value: double, low: int, high: int>>>"


def fit_forest(
    df: DataFrame, feature_cols: Sequence[str], num_trees: int, max_depth: int
) -> RandomForestClassificationModel:
    """Fit a random forest on numeric ``feature_cols`` and a binary ``label``.

    Rows are repartitioned and sorted by value, so the model does not depend on the input's partitioning or order.
    """
    training_df = df.repartition(
        TRAINING_PARTITIONS, *feature_cols
    ).sortWithinPartitions(*feature_cols, "label")
    classifier = RandomForestClassifier(
        numTrees=num_trees,
        maxDepth=max_depth,
        minInstancesPerNode=3,
        featureSubsetStrategy="0.5",
        seed=SEED,
    )
    return classifier.fit(
        VectorAssembler(inputCols=list(feature_cols), outputCol="features").transform(
            training_df
        )
    )


def probability_sql(
    spark: SparkSession,
    forest: RandomForestClassificationModel,
    feature_exprs: Sequence[str],
) -> str:
    """Build SQL for the forest's probability of label 1, given its feature expressions in training order.

    The trees are embedded as one JSON literal and traversed with ``aggregate``, so the expression tree that Spark
    parses and plans does not grow with the forest.
    """
    with scratch_folder(spark, "forest") as folder:
        forest.save(folder)
        node_rows = spark.read.parquet(f"{folder}/data").collect()
    trees = [[] for _ in range(forest.getNumTrees)]
    for row in sorted(node_rows, key=lambda row: row.nodeData.id):
        trees[row.treeID].append(_serialize_node(row.nodeData))
    leaf_sql = f"""aggregate(
        sequence(1, {forest.getMaxDepth()}), _tree[0],
        (_node, _level) -> _tree[IF(_inputs[_node.input] <= _node.value, _node.low, _node.high)]
    )"""
    sum_sql = f"aggregate(from_json('{json.dumps(trees)}', '{_TREES_SCHEMA}'), 0D, (_sum, _tree) -> _sum + {leaf_sql}.value)"
    return f"transform(array(array({', '.join(feature_exprs)})), _inputs -> {sum_sql})[0] / {len(trees)}D"


def _serialize_node(node: Row) -> dict[str, float]:
    """Convert a node to a dict. ``value`` is a split's threshold or a leaf's probability; leaves point to themselves."""
    if node.leftChild < 0:
        probability = sum(node.impurityStats[1:]) / sum(node.impurityStats)
        return {"input": 0, "value": probability, "low": node.id, "high": node.id}
    (threshold,) = node.split.leftCategoriesOrThreshold
    return {
        "input": node.split.featureIndex,
        "value": threshold,
        "low": node.leftChild,
        "high": node.rightChild,
    }
