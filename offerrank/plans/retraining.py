"""Retrain on the last campaign's outcomes and promote the new scorer only if it outperforms the saved one."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerrank.operators.classifiers import LOGISTIC, Candidate
from offerrank.operators.evaluation import (
    Evaluation,
    get_selected_model,
    with_model_rank,
)
from offerrank.operators.joins import find_hot_keys, salted_join, union_all
from offerrank.operators.outcomes import label_customers_from_responses
from offerrank.operators.sampling import FIT, HOLDOUT, with_split
from offerrank.operators.scorer import MANIFEST, Scorer
from offerrank.plans.scoring import scorer_path
from offerrank.schema import FOLD, ID, LABEL, MODEL, RESPONSES, SCORE, SCORED, SPLIT
from offerrank.sources.files import exists
from offerrank.sources.reports import ReportStore
from offerrank.sources.scratch import materialize, resolve_output_dir
from offerrank.sources.tables import read_labelled, read_table

# Fully tied models are ranked by name, so a tie goes to the current one.
CURRENT, RETRAINED = "current", "retrained"


def retrain_with_outcomes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    candidate: Candidate = LOGISTIC,
) -> DataFrame:
    """Retrain with campaign responses as new labels, and promote the model if it ranks a 20% holdout of them better.

    The current scorer is the one saved in ``output_dir``. If there is none, it is fitted on the training table,
    excluding customers with a campaign outcome. The retrained scorer also trains on 80% of those customers. Returns
    every customer with an outcome, with both scores for holdout rows. The metrics and the promotion decision are
    written to ``reports/retraining.json``.
    """
    reports = ReportStore(spark, resolve_output_dir(spark, output_dir))
    path = scorer_path(reports.output_dir)
    labelled_df = read_labelled(spark, data_dir)
    outcomes_df = label_customers_from_responses(
        read_table(spark, data_dir, SCORED), read_table(spark, data_dir, RESPONSES)
    )
    split_df = with_split(materialize(outcomes_df)).drop(FOLD)
    fit_df, holdout_df = (
        split_df.filter(F.col(SPLIT) == split_name) for split_name in (FIT, HOLDOUT)
    )
    history_df = materialize(
        salted_join(
            labelled_df,
            split_df.select(ID),
            ID,
            find_hot_keys(labelled_df, ID),
            "left_anti",
        )
    )

    train_df = union_all([history_df, fit_df.drop(SPLIT)])
    if exists(spark, f"{path}/{MANIFEST}"):
        retrained_scorer = Scorer.fit(train_df, candidate)
    else:
        baseline_scorer, retrained_scorer = Scorer.fit_each(
            [history_df, train_df], candidate
        )
        baseline_scorer.save(spark, path)
    current_scorer = Scorer.load(spark, path)
    scored_df = materialize(
        retrained_scorer.with_score(
            current_scorer.with_score(holdout_df, CURRENT), RETRAINED
        )
    )
    evaluation = Evaluation.of(
        scored_df.unpivot([ID, LABEL], [CURRENT, RETRAINED], MODEL, SCORE)
    )
    promoted = get_selected_model(with_model_rank(evaluation.metrics)) == RETRAINED
    metrics = {name: evaluation.document_of(name) for name in (CURRENT, RETRAINED)}
    if promoted:
        replace(
            retrained_scorer,
            validation_metrics=metrics[RETRAINED]
            | {MODEL: retrained_scorer.model_name},
        ).save(spark, path)
    reports.write_document(
        "retraining",
        {"promoted": promoted, "compared_with": current_scorer.version} | metrics,
    )
    score_columns = (
        F.col(name).alias(f"{name}_score") for name in (CURRENT, RETRAINED)
    )
    return union_all([scored_df, fit_df]).select(
        ID, LABEL, SPLIT, *score_columns, F.lit(promoted).alias("promoted")
    )
