"""Model explainability: global permutation importance and per-customer feature contributions."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerrank.functions.values import content_hash_sql, sql_double, sql_text
from offerrank.operators.classifiers import Model, linear_terms_sql, with_probability
from offerrank.operators.curves import compute_average_precisions
from offerrank.operators.joins import materialize_aggregate
from offerrank.operators.model_inputs import MODEL_INPUTS
from offerrank.operators.ordering import count_duplicates, rank_rows
from offerrank.operators.scorer import Scorer
from offerrank.schema import CUSTOMER_COLUMNS, ID, LABEL, SCORE, SEED
from offerrank.session import session_setting, get_task_slots
from offerrank.sources.scratch import materialize
from offerrank.trees.swaps import FlatTree, swapped_scores

PERMUTATION_REPEATS = 5
PAIRS_PER_TASK = 200_000
_PROBABILITY_FLOOR = 1e-12
_ROW_KEY_COLUMNS = (ID, "row_key", "copies")
# The row limit already bounds Arrow batches of narrow rows. Checking byte size after every row costs more than scoring.
_MAX_ARROW_BATCH_BYTES_CONF = (
    "spark.sql.execution.arrow.maxBytesPerBatch",
    str(2**31 - 1),
)

# Adds the score column to a DataFrame, given the SQL expressions for its features.
ScoreFunction = Callable[[DataFrame, Sequence[str]], DataFrame]


def permutation_importance(
    score: ScoreFunction,
    matrix: DataFrame,
    inputs: Sequence[str] = MODEL_INPUTS,
    repeats: int = PERMUTATION_REPEATS,
    seed: int = SEED,
    forest: Sequence[Sequence[FlatTree]] = (),
) -> DataFrame:
    """Compute the drop in average precision when each feature is permuted across all rows of a labelled ``matrix``.

    Each repeat pairs every row with a donor row through an equi-join on permuted positions. The row is then scored once
    per feature with the donor's value substituted, and all variants are evaluated in one grouped pass. If the
    ``forest`` used by ``score`` is provided, the variants of a row share their traversal of each tree.
    """
    features_df = materialize(
        matrix.selectExpr(LABEL, f"array({', '.join(inputs)}) AS own")
    )
    indexed_df = materialize(
        rank_rows(features_df, [content_hash_sql(features_df.columns)], rank="position")
    )
    repeated_df = indexed_df.selectExpr(
        "position AS origin",
        "own AS donor",
        f"explode(sequence(1, {repeats})) AS repeat",
    )
    donors_df = rank_rows(
        repeated_df, [f"xxhash64({seed}, repeat, origin)"], ["repeat"], "position"
    )
    # The join's data size is a poor proxy for downstream scoring cost, so derive the partition count from the row count.
    num_partitions = max(
        get_task_slots(matrix.sparkSession),
        indexed_df.count() * repeats // PAIRS_PER_TASK,
    )
    pairs_df = donors_df.repartition(num_partitions, "position").join(
        indexed_df, "position"
    )
    # The first repeat also includes variant -1, the unpermuted baseline.
    if forest:
        scored_df = _score_forest_permutations(pairs_df, forest)
    else:
        variants_df = pairs_df.withColumn(
            "variant",
            F.expr(f"explode(sequence(IF(repeat = 1, -1, 0), {len(inputs) - 1}))"),
        )
        permuted_inputs = [
            f"IF(variant = {i}, donor[{i}], own[{i}])" for i in range(len(inputs))
        ]
        scored_df = score(variants_df, permuted_inputs)
    baseline_df = score(features_df, [f"own[{i}]" for i in range(len(inputs))])
    with session_setting(matrix.sparkSession, *_MAX_ARROW_BATCH_BYTES_CONF):
        pr_auc_df = materialize_aggregate(
            compute_average_precisions(scored_df, ["variant", "repeat"], baseline_df)
        )
    return _rank_importances(pr_auc_df, inputs)


def _score_forest_permutations(
    pairs_df: DataFrame, forest: Sequence[Sequence[FlatTree]]
) -> DataFrame:
    """Return the label, ``repeat`` and score for each ``variant`` of rows with ``own`` and ``donor`` feature arrays."""

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            original, donor = (
                batch[name].flatten().to_numpy().reshape(len(batch), -1)
                for name in ("own", "donor")
            )
            scores = swapped_scores(forest, original, donor)
            mask = np.ones(scores.shape, bool)
            mask[:, 0] = batch["repeat"].to_numpy() == 1
            row_indices, col_indices = np.nonzero(mask)
            passthrough = {
                name: batch[name].take(row_indices) for name in (LABEL, "repeat")
            }
            yield pa.record_batch(
                passthrough
                | {"variant": (col_indices - 1).astype(np.int32), SCORE: scores[mask]}
            )

    cast_exprs = (
        f"CAST({name} AS array<double>) AS {name}" for name in ("own", "donor")
    )
    typed_df = pairs_df.selectExpr(f"BIGINT({LABEL}) AS {LABEL}", "repeat", *cast_exprs)
    return typed_df.mapInArrow(
        score_batches, f"{LABEL} bigint, repeat int, variant int, {SCORE} double"
    )


def _rank_importances(pr_auc_df: DataFrame, inputs: Sequence[str]) -> DataFrame:
    """Rank features by mean PR AUC drop across repeats. Drops are rounded so that an unused feature gets exactly 0."""
    baseline_row = pr_auc_df.filter("variant = -1").first()
    baseline = sql_double(baseline_row.pr_auc if baseline_row else None)
    drops_df = pr_auc_df.filter("variant >= 0").selectExpr(
        f"array({', '.join(map(sql_text, inputs))})[variant] AS feature",
        f"round({baseline} - pr_auc, 12) AS lost",
    )
    summary_df = drops_df.groupBy("feature").agg(
        F.expr("avg(lost) AS importance_mean"),
        F.expr("stddev_pop(lost) AS importance_std"),
    )
    return summary_df.selectExpr(
        "*",
        "BIGINT(row_number() OVER (ORDER BY importance_mean DESC, feature)) AS importance_rank",
        f"{baseline} AS baseline_pr_auc",
    )


def get_top_features(importance_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` features in descending order of importance."""
    return importance_df.orderBy("importance_rank").limit(top_n)


def compute_score_contributions(scorer: Scorer, customers_df: DataFrame) -> DataFrame:
    """Return one row per distinct customer record and feature, with its ``contribution`` to the score's log-odds.

    ``row_key`` is a hash of the id and attributes that distinguishes records sharing an id; ``copies`` counts identical
    records. Contributions are relative to a baseline customer with the median or mode of every feature. They sum to
    the customer's log-odds minus ``baseline_log_odds``; ``contribution_rank`` 1 raises the score most. For a
    logistic model they are the exact Shapley values.
    """
    deduplicated_df = count_duplicates(customers_df.select(*CUSTOMER_COLUMNS))
    keyed_df = deduplicated_df.selectExpr(
        *CUSTOMER_COLUMNS,
        f"{content_hash_sql(CUSTOMER_COLUMNS)} AS row_key",
        "_copies AS copies",
    )
    display_values = (
        f"array({', '.join(f'STRING({name})' for name in MODEL_INPUTS)}) AS _readable"
    )
    matrix = scorer.stages.preprocess(
        scorer.stages.features.transform(keyed_df).selectExpr("*", display_values)
    )
    baseline_values = scorer.stages.typical_inputs()
    baseline = [sql_double(baseline_values[name]) for name in MODEL_INPUTS]
    attribution_fn = (
        _linear_contributions
        if isinstance(scorer.model, LogisticRegressionModel)
        else _stepwise_contributions
    )
    contribution_structs = ", ".join(
        f"struct(_parts[{i}] AS contribution, {sql_text(name)} AS feature, _readable[{i}] AS feature_value)"
        for i, name in enumerate(MODEL_INPUTS)
    )
    exploded_df = attribution_fn(scorer.model, matrix, baseline).selectExpr(
        *_ROW_KEY_COLUMNS,
        SCORE,
        "baseline_log_odds",
        f"posexplode(sort_array(array({contribution_structs}), false)) AS (place, part)",
    )
    return exploded_df.selectExpr(
        *_ROW_KEY_COLUMNS,
        SCORE,
        "baseline_log_odds",
        "part.feature",
        "part.feature_value",
        "part.contribution",
        "place + 1L AS contribution_rank",
    )


def _linear_contributions(
    model: LogisticRegressionModel, matrix: DataFrame, baseline: Sequence[str]
) -> DataFrame:
    deltas = [
        f"{name} - {baseline_value}"
        for name, baseline_value in zip(MODEL_INPUTS, baseline, strict=True)
    ]
    return with_probability(model, matrix).selectExpr(
        "*",
        f"{' + '.join([sql_double(model.intercept), *linear_terms_sql(model, baseline)])} AS baseline_log_odds",
        f"array({', '.join(linear_terms_sql(model, deltas))}) AS _parts",
    )


def _stepwise_contributions(
    model: Model, matrix: DataFrame, baseline: Sequence[str]
) -> DataFrame:
    """Average each feature's marginal contribution when replacing baseline values in forward and reverse feature order.

    Using an ordering and its reverse splits each pairwise interaction evenly between its features, as Shapley values do.
    The steps of both paths are exploded into rows of one DataFrame, which the model scores in a single pass.
    """
    num_features = len(MODEL_INPUTS)
    # Steps up to ``num_features`` replace baseline values with the customer's; later steps revert them in the same order.
    steps_df = matrix.withColumn(
        "_station", F.expr(f"explode(sequence(0, {2 * num_features - 1}))")
    )
    step_inputs = [
        f"IF(_station > {i} AND _station <= {num_features + i}, {name}, {baseline[i]})"
        for i, name in enumerate(MODEL_INPUTS)
    ]
    scored_df = with_probability(model, steps_df, step_inputs).selectExpr(
        "*", f"{_log_odds_sql(SCORE)} AS _log_odds"
    )
    paths_df = scored_df.groupBy(*_ROW_KEY_COLUMNS).agg(
        F.expr(
            "sort_array(collect_list(struct(_station, _log_odds)))._log_odds AS _path"
        ),
        F.expr(f"max({SCORE}) FILTER (WHERE _station = {num_features}) AS {SCORE}"),
        F.expr("first(_readable) AS _readable"),
    )
    contributions = ", ".join(
        f"(_path[{i + 1}] - _path[{i}] + _path[{num_features + i}] - _path[{(num_features + i + 1) % (2 * num_features)}]) / 2"
        for i in range(num_features)
    )
    return paths_df.selectExpr(
        "*", "_path[0] AS baseline_log_odds", f"array({contributions}) AS _parts"
    )


def _log_odds_sql(probability: str) -> str:
    floor = sql_double(_PROBABILITY_FLOOR)
    return (
        f"ln(greatest({probability}, {floor}) / greatest(1 - {probability}, {floor}))"
    )
