"""Hand grown trees to MLlib through its saved-model format, so that they are scored, saved and loaded on the JVM."""

import json
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import (
    GBTClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.sql import SparkSession

from offerrank.session import create_local_dataframe, run_concurrently
from offerrank.sources.scratch import scratch_folder
from offerrank.trees.nodes import get_split_nodes, compute_mean_targets
from offerrank.trees.swaps import FlatTree

_NODE_DATA_TEMPLATE = """struct(
    INT(id) AS id, {prediction} AS prediction, {impurity} AS impurity, array({stats}) AS impurityStats,
    BIGINT(size) AS rawCount, IF(child = id, -1D, {gain}) AS gain,
    INT(IF(child = id, -1, child)) AS leftChild, INT(IF(child = id, -1, child + 1)) AS rightChild,
    struct(
        INT(IF(child = id, -1, input)) AS featureIndex,
        IF(child = id, array(), array(edge)) AS leftCategoriesOrThreshold,
        -1 AS numCategories
    ) AS split
) AS nodeData"""
# For each ensemble, its trees' class and impurity and the SQL of their nodes. Boosting leaves a node's variance at 0.
_TREE_SPECS_BY_MODEL = {
    RandomForestClassificationModel: (
        "classification.DecisionTreeClassificationModel",
        "gini",
        _NODE_DATA_TEMPLATE.format(
            prediction="DOUBLE(mean > 0.5)",
            impurity="2 * mean * (1 - mean)",
            stats="greatest(weight - target, 0D), target",
            gain="2 * gain",
        ),
    ),
    GBTClassificationModel: (
        "regression.DecisionTreeRegressionModel",
        "variance",
        _NODE_DATA_TEMPLATE.format(
            prediction="mean",
            impurity="0D",
            stats="weight, target, mean * target",
            gain="gain",
        ),
    ),
}


def to_mllib_model[Ensemble](
    spark: SparkSession,
    kind: type[Ensemble],
    trees: Sequence[np.ndarray],
    weights: Sequence[float],
    edges: Sequence[np.ndarray],
    params: dict,
) -> Ensemble:
    """The ``kind`` of model that holds the weighted ``trees``, split at the ``edges`` of their bins."""
    tree_class, impurity, node_data = _TREE_SPECS_BY_MODEL[kind]
    params = params | {"impurity": impurity}

    def metadata(name: str, **fields: object) -> str:
        header = {
            "class": f"org.apache.spark.ml.{name}",
            "timestamp": 0,
            "sparkVersion": spark.version,
        }
        return json.dumps(
            header
            | {"uid": name.rpartition(".")[2], "paramMap": {}, "defaultParamMap": {}}
            | fields
        )

    shape = {"numFeatures": len(edges), "numClasses": 2, "numTrees": len(trees)}
    whole = metadata(f"classification.{kind.__name__}", paramMap=params, **shape)
    each = metadata(tree_class)
    listed = [(number, each, weight) for number, weight in enumerate(weights)]
    nodes = spark.createDataFrame(
        pa.concat_tables(
            _build_node_table(number, tree, edges) for number, tree in enumerate(trees)
        )
    )
    with scratch_folder(spark, "model") as folder:
        run_concurrently(
            spark,
            lambda: create_local_dataframe(spark, [(whole,)], "value string")
            .coalesce(1)
            .write.text(f"{folder}/metadata"),
            lambda: create_local_dataframe(
                spark, listed, "_1 int, _2 string, _3 double"
            ).write.parquet(f"{folder}/treesMetadata"),
            lambda: nodes.selectExpr("INT(tree) AS treeID", node_data).write.parquet(
                f"{folder}/data"
            ),
        )
        return kind.load(folder)


def flat_trees(
    spark: SparkSession, model: RandomForestClassificationModel
) -> list[FlatTree]:
    """The trees of a forest that splits on numbers. A leaf's votes are the shares of classes 0 and 1 in it."""
    weights = [f"coalesce(get(impurityStats, {label}), 0D)" for label in (0, 1)]
    columns = (
        "BIGINT(greatest(split.featureIndex, 0))",
        "IF(leftChild < 0, 0D, split.leftCategoriesOrThreshold[0])",
        *(f"BIGINT(IF(leftChild < 0, id, {side}Child))" for side in ("left", "right")),
        *(
            f"coalesce(try_divide({weight}, {' + '.join(weights)}), 0D)"
            for weight in weights
        ),
    )
    with scratch_folder(spark, "model") as folder:
        model.save(folder)
        saved = spark.read.parquet(f"{folder}/data").select("treeID", "nodeData.*")
        nodes = saved.selectExpr("treeID", "id", *columns).toArrow().sort_by("id")
    owners, _, *fields = (column.to_numpy() for column in nodes.columns)
    trees = []
    for number in range(model.getNumTrees):
        inputs, edges, lefts, rights, *votes = (
            field[owners == number] for field in fields
        )
        children = np.column_stack([lefts, rights])
        level = np.zeros(1, np.intp)
        depth = 0
        while len(level := children[level[lefts[level] != level]].ravel()):
            depth += 1
        trees.append(
            FlatTree(inputs, edges, children.ravel(), np.column_stack(votes), depth)
        )
    return trees


def _build_node_table(
    number: int, tree: np.ndarray, edges: Sequence[np.ndarray]
) -> pa.Table:
    """The nodes that can be reached from the root, numbered without gaps."""
    is_kept = np.arange(len(tree)) == 0
    thresholds = np.zeros(len(tree))
    for fork in get_split_nodes(tree):
        node = tree[fork]
        is_kept[node["left"] : node["left"] + 2], thresholds[fork] = (
            is_kept[fork],
            edges[node["input"]][node["bin"]],
        )
    ids, (size, weight, target) = is_kept.cumsum() - 1, tree["totals"].T
    places = {"tree": np.full(len(tree), number), "id": ids, "child": ids[tree["left"]]}
    splits = {"input": tree["input"], "edge": thresholds, "gain": tree["gain"]}
    totals = {
        "size": size,
        "weight": weight,
        "target": target,
        "mean": compute_mean_targets(tree),
    }
    return pa.table(
        {name: values[is_kept] for name, values in (places | splits | totals).items()}
    )
