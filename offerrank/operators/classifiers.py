"""Class-balanced candidate classifiers, represented as MLlib models, and probability scoring."""

from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, replace
from functools import partial
from itertools import batched, islice

import numpy as np
from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    ClassificationModel,
    GBTClassificationModel,
    LogisticRegression,
    LogisticRegressionModel,
    ProbabilisticClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerrank.functions.values import content_hash_sql, sql_double
from offerrank.operators.model_inputs import MODEL_INPUTS
from offerrank.operators.sampling import balanced_weight, compute_class_weights
from offerrank.schema import ID, LABEL, SCORE, SEED
from offerrank.session import run_concurrently
from offerrank.sources.scratch import drop_materialized, materialize
from offerrank.trees.bins import SAMPLING_KEY, WEIGHT, BinnedRows
from offerrank.trees.boosting import fit_boosted_trees
from offerrank.trees.forest import fit_forest_trees
from offerrank.trees.models import to_mllib_model, flat_trees
from offerrank.trees.swaps import FlatTree

FEATURES_COLUMN = "_features"
_VALIDATION_COLUMN = "_withheld"
_COLUMN_PARAMS = {
    "featuresCol": FEATURES_COLUMN,
    "labelCol": LABEL,
    "weightCol": WEIGHT,
}


@dataclass(frozen=True)
class TrainingData:
    """Weighted training rows (features as columns and as a vector), their count, and the weights of classes 0 and 1."""

    rows: DataFrame
    count: int
    weights: np.ndarray

    def binned(self, bins: int, validation_expr: str = "false") -> BinnedRows:
        return BinnedRows.of(self.rows, MODEL_INPUTS, self.count, bins, validation_expr)


def assemble_features(inputs: Sequence[str]) -> Column:
    """Build the ``FEATURES_COLUMN`` vector from SQL expressions, with size metadata so MLlib need not infer it."""
    vector = array_to_vector(F.expr(f"array({', '.join(inputs)})"))
    return vector.alias(
        FEATURES_COLUMN, metadata={"ml_attr": {"num_attrs": len(inputs)}}
    )


@contextmanager
def balanced_examples(
    matrix: DataFrame, sizes: dict[int, int]
) -> Iterator[TrainingData]:
    """Materialize the labelled features for the duration of the context, weighted using the class counts in ``sizes``.

    Rows are written without a shuffle or cache, since no model depends on row order.
    """
    row_count = sum(sizes.values())
    if row_count == 0:
        raise ValueError("There are no labelled rows to train on")
    materialized_df = materialize(matrix.select(ID, LABEL, *MODEL_INPUTS))
    train_df = materialized_df.select(
        "*",
        assemble_features(MODEL_INPUTS),
        balanced_weight(sizes).alias(WEIGHT),
        F.expr(f"pmod(xxhash64('withheld', {ID}), 10) = 0").alias(_VALIDATION_COLUMN),
        F.expr(content_hash_sql(materialized_df.columns, SEED)).alias(SAMPLING_KEY),
    )
    try:
        yield TrainingData(
            train_df,
            row_count,
            np.array(
                [compute_class_weights(sizes).get(label, 0.0) for label in (0, 1)]
            ),
        )
    finally:
        drop_materialized(materialized_df)


@dataclass(frozen=True)
class Logistic:
    """L2-regularized logistic regression: minimizes total weighted log loss plus half the squared coefficient norm."""

    name: str = "Logistic Regression"
    max_iterations: int = 800
    tolerance: float = 1e-6

    def fit(self, train_data: TrainingData) -> LogisticRegressionModel:
        # MLlib averages the loss over the weights, which add up to the row count; the penalty is scaled to match.
        return LogisticRegression(
            **_COLUMN_PARAMS,
            regParam=1 / train_data.count,
            standardization=False,
            maxIter=self.max_iterations,
            tol=self.tolerance,
        ).fit(train_data.rows)


@dataclass(frozen=True)
class ForestModel:
    """A random forest stored as several MLlib sub-forests, with all trees weighted equally."""

    parts: tuple[RandomForestClassificationModel, ...]


@dataclass(frozen=True)
class Forest:
    """Random forest of bootstrapped trees that consider sqrt(number of features) features at each split."""

    name: str = "Random Forest"
    trees: int = 140
    depth: int = 12
    rows_per_leaf: int = 60
    trees_per_part: int = 20
    bins: int = 32

    def fit(self, train_data: TrainingData) -> ForestModel:
        """Fit sub-forests concurrently on one cached copy of the binned rows. Batching bounds per-task histogram size."""
        spark = train_data.rows.sparkSession
        binned = train_data.binned(self.bins)

        def fit_subforest(seeds: Sequence[int]) -> RandomForestClassificationModel:
            trees = fit_forest_trees(
                binned.parts,
                binned.sizes,
                train_data.weights,
                seeds,
                self.depth,
                self.rows_per_leaf,
            )
            params = _COLUMN_PARAMS | _tree_params(self) | {"numTrees": len(trees)}
            return to_mllib_model(
                spark,
                RandomForestClassificationModel,
                trees,
                [1.0] * len(trees),
                binned.edges,
                params,
            )

        try:
            binned.parts.persist(StorageLevel.MEMORY_AND_DISK).count()
            seed_batches = batched(range(SEED, SEED + self.trees), self.trees_per_part)
            return ForestModel(
                tuple(
                    run_concurrently(
                        spark,
                        *(partial(fit_subforest, batch) for batch in seed_batches),
                    )
                )
            )
        finally:
            binned.parts.unpersist()


@dataclass(frozen=True)
class Boosting:
    """Gradient-boosted trees. Without ``patience``, all ``rounds`` are trained on all rows in one fit.

    Setting ``patience`` enables early stopping: 10% of customers are held out for validation, and training stops after
    ``patience`` consecutive trees fail to improve the best validation loss. Those trees remain in the model.
    """

    name: str = "Hist Gradient Boosting"
    rounds: int = 220
    learning_rate: float = 0.06
    depth: int = 5
    rows_per_leaf: int = 20
    subsample: float = 1.0
    bins: int = 255
    patience: int | None = None
    trial_rounds: int = 5

    def fit(self, train_data: TrainingData) -> GBTClassificationModel:
        """Fit each tree once, checking early stopping every ``trial_rounds``. The interval does not affect the model."""
        can_stop_early = (
            self.patience is not None
            and train_data.rows.select(_VALIDATION_COLUMN).distinct().count() == 2
        )
        binned = train_data.binned(
            self.bins, _VALIDATION_COLUMN if can_stop_early else "false"
        )
        hyperparams = (
            self.learning_rate,
            self.depth,
            self.rows_per_leaf,
            self.subsample,
        )
        fitted_rounds, stop_round = [], None
        with closing(
            fit_boosted_trees(
                binned.parts,
                binned.sizes,
                train_data.weights,
                train_data.count,
                *hyperparams,
            )
        ) as rounds:
            for batch in batched(islice(rounds, self.rounds), self.trial_rounds):
                fitted_rounds += batch
                if can_stop_early and (
                    stop_round := self.stalls_at([loss for *_, loss in fitted_rounds])
                ):
                    break
        trees, weights, _ = zip(*fitted_rounds[:stop_round], strict=True)
        params = (
            _COLUMN_PARAMS
            | _tree_params(self)
            | {"maxIter": self.rounds, "stepSize": self.learning_rate}
        )
        return to_mllib_model(
            train_data.rows.sparkSession,
            GBTClassificationModel,
            trees,
            weights,
            binned.edges,
            params,
        )

    def stalls_at(self, losses: Sequence[float]) -> int | None:
        """Return the tree count at which early stopping triggers, given the loss after each tree, or ``None``."""
        best_index = 0
        for index, loss in enumerate(losses):
            if loss < losses[best_index]:
                best_index = index
            elif index - best_index == self.patience:
                return index + 1
        return None

    def with_length(self, rounds: int) -> "Boosting":
        """Return a copy that trains exactly ``rounds`` trees on all rows, without early stopping."""
        return replace(self, rounds=rounds, patience=None)


def _tree_params(candidate: Forest | Boosting) -> dict[str, int]:
    return {
        "maxDepth": candidate.depth,
        "minInstancesPerNode": candidate.rows_per_leaf,
        "maxBins": candidate.bins,
    }


Candidate = Logistic | Forest | Boosting
Model = ClassificationModel | ForestModel

LOGISTIC = Logistic()
FOREST = Forest()
BOOSTING = Boosting()
CANDIDATES = (LOGISTIC, FOREST, BOOSTING)

# Optional boosting configurations with more rounds, in addition to the three default candidates.
BOOSTING_PRESETS = (
    Boosting(
        "depth_5",
        rounds=450,
        learning_rate=0.035,
        depth=5,
        rows_per_leaf=5,
        subsample=0.85,
        patience=10,
    ),
    Boosting(
        "leaves_31",
        rounds=500,
        learning_rate=0.035,
        depth=5,
        subsample=0.85,
        patience=10,
    ),
    Boosting("depth_6", rounds=500, learning_rate=0.04, depth=6, patience=10),
)


def save_model(model: Model, path: str) -> None:
    """Save a model to a new directory in MLlib's native format."""
    PipelineModel(
        list(model.parts) if isinstance(model, ForestModel) else [model]
    ).save(path)


def load_model(path: str) -> Model:
    stages = PipelineModel.load(path).stages
    return (
        ForestModel(tuple(stages))
        if isinstance(stages[0], RandomForestClassificationModel)
        else stages[0]
    )


def log_loss_by_tree(
    model: GBTClassificationModel, labelled_df: DataFrame
) -> list[float]:
    """Return the weighted mean log loss after each tree. MLlib reports twice this value, as its labels are -1 and 1."""
    return [loss / 2 for loss in model.evaluateEachIteration(labelled_df)]


def flatten_forest(spark: SparkSession, model: Model) -> list[list[FlatTree]]:
    """Convert each sub-forest to arrays that executors can traverse. Return an empty list for other model types."""
    if not isinstance(model, ForestModel):
        return []
    return run_concurrently(
        spark, *(partial(flat_trees, spark, subforest) for subforest in model.parts)
    )


def linear_terms_sql(
    model: LogisticRegressionModel, inputs: Sequence[str]
) -> list[str]:
    """Return a SQL expression for each input multiplied by its coefficient."""
    coefficients = model.coefficients.toArray()
    return [
        f"{sql_double(weight)} * ({value})"
        for weight, value in zip(coefficients, inputs, strict=True)
    ]


def with_probability(
    model: Model,
    matrix: DataFrame,
    inputs: Sequence[str] = MODEL_INPUTS,
    name: str = SCORE,
) -> DataFrame:
    """Add the positive-class probability, or the sigmoid of the margin for a non-probabilistic model.

    ``inputs`` are SQL expressions in feature vector order. A logistic model is inlined as SQL arithmetic for codegen.
    """
    if isinstance(model, LogisticRegressionModel):
        margin = " + ".join(
            [sql_double(model.intercept), *linear_terms_sql(model, inputs)]
        )
        return matrix.withColumn(name, F.expr(f"1 / (1 + exp(-({margin})))"))
    if isinstance(model, ForestModel):
        tree_counts = {
            f"_vote{index}": subforest.getNumTrees
            for index, subforest in enumerate(model.parts)
        }
        for vote_col, subforest in zip(tree_counts, model.parts, strict=True):
            matrix = with_probability(subforest, matrix, inputs, vote_col)
        weighted_sum = " + ".join(
            f"{count} * {vote_col}" for vote_col, count in tree_counts.items()
        )
        return matrix.withColumn(
            name, F.expr(f"({weighted_sum}) / {sum(tree_counts.values())}")
        ).drop(*tree_counts)
    predictions_df = model.transform(matrix.select("*", assemble_features(inputs)))
    if isinstance(model, ProbabilisticClassificationModel):
        probability = vector_to_array(F.col(model.getProbabilityCol()))[1]
    else:
        probability = 1 / (
            1 + F.exp(-vector_to_array(F.col(model.getRawPredictionCol()))[1])
        )
    return predictions_df.withColumn(name, probability).drop(
        *set(predictions_df.columns).difference(matrix.columns)
    )
