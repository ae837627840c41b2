"""Holdout evaluation of multiple models at once, and model selection."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerrank.operators.curves import (
    compute_auc_from_counts,
    compute_ranking_metrics,
    count_classes_by_score,
)
from offerrank.operators.joins import materialize_aggregate, union_all
from offerrank.operators.lift import LIFT_METRICS, build_decile_table, summarize_lift
from offerrank.operators.thresholds import (
    DEFAULT_THRESHOLD,
    CONFUSION_COLUMNS,
    POINT_METRICS,
    best_threshold,
    classification_report,
    confusion_matrix,
    threshold_sweep,
    with_point_metrics,
)
from offerrank.schema import MODEL
from offerrank.session import run_concurrently

HEADLINE_METRICS = ("roc_auc", "pr_auc", *POINT_METRICS, *LIFT_METRICS)
SELECTION_METRICS = ("pr_auc", "roc_auc", "top_decile_lift")


def with_model_rank(metrics_df: DataFrame, tie_breaker: str = MODEL) -> DataFrame:
    """Rank models (one row each) by ``SELECTION_METRICS`` and then ``tie_breaker``, marking rank 1 as ``selected``.

    These metrics are rounded to 12 decimals so that floating-point summation order cannot break ties between models.
    """
    order_by = ", ".join(
        [*(f"{name} DESC NULLS LAST" for name in SELECTION_METRICS), tie_breaker]
    )
    rounded_df = metrics_df.withColumns(
        {name: F.round(name, 12) for name in SELECTION_METRICS}
    )
    ranked_df = rounded_df.withColumn(
        "model_rank", F.expr(f"BIGINT(row_number() OVER (ORDER BY {order_by}))")
    )
    return ranked_df.withColumn("selected", F.expr("model_rank = 1"))


def get_selected_model(ranked_df: DataFrame) -> str | None:
    """Return the selected model's name from the output of ``with_model_rank``, or ``None`` if there are no models."""
    selected_row = ranked_df.filter("selected").select(MODEL).first()
    return selected_row[MODEL] if selected_row else None


@dataclass(frozen=True)
class RankingQuality:
    """Ranking metrics per model: ROC AUC, PR AUC and the decile table."""

    areas: DataFrame
    deciles: DataFrame

    @classmethod
    def of(cls, scores_df: DataFrame) -> "RankingQuality":
        """Compute ranking metrics from ``model_name, id, response, propensity_score`` rows."""
        auc_df, deciles_df = run_concurrently(
            scores_df.sparkSession,
            lambda: materialize_aggregate(
                compute_ranking_metrics(scores_df, [MODEL]).select(
                    MODEL, "roc_auc", "pr_auc"
                )
            ),
            lambda: materialize_aggregate(build_decile_table(scores_df, [MODEL])),
        )
        return cls(auc_df, deciles_df)

    def metrics(self) -> DataFrame:
        return self.areas.join(summarize_lift(self.deciles, [MODEL]), MODEL)


@dataclass(frozen=True)
class Evaluation:
    """Evaluation results for the validation reports. Each table has a few rows per model."""

    metrics: DataFrame
    deciles: DataFrame
    sweep: DataFrame

    @classmethod
    def of(
        cls, scores_df: DataFrame, threshold: float = DEFAULT_THRESHOLD
    ) -> "Evaluation":
        """Evaluate ``model_name, id, response, propensity_score`` rows, with the point metrics at ``threshold``.

        Only the deciles need row-level data. All other metrics are derived from the class counts per score.
        """
        spark = scores_df.sparkSession

        def compute_count_metrics() -> list[DataFrame]:
            counts_df = count_classes_by_score(scores_df, [MODEL])
            auc_df, sweep_df = run_concurrently(
                spark,
                lambda: materialize_aggregate(
                    compute_auc_from_counts(counts_df, [MODEL]).select(
                        MODEL, "roc_auc", "pr_auc"
                    )
                ),
                lambda: materialize_aggregate(threshold_sweep(counts_df, [MODEL])),
            )
            best_threshold_df = best_threshold(sweep_df, [MODEL]).select(
                MODEL, F.struct("threshold", *POINT_METRICS).alias("best_step")
            )
            confusion_df = with_point_metrics(
                confusion_matrix(counts_df, [MODEL], threshold)
            )
            return [
                materialize_aggregate(
                    confusion_df.join(auc_df, MODEL).join(best_threshold_df, MODEL)
                ),
                sweep_df,
            ]

        (metrics_df, sweep_df), deciles_df = run_concurrently(
            spark,
            compute_count_metrics,
            lambda: materialize_aggregate(build_decile_table(scores_df, [MODEL])),
        )
        metrics_df = metrics_df.join(
            summarize_lift(deciles_df, [MODEL]), MODEL
        ).withColumn("threshold", F.lit(float(threshold)))
        return cls(materialize_aggregate(metrics_df), deciles_df, sweep_df)

    @classmethod
    def combined(cls, results: Sequence["Evaluation"]) -> "Evaluation":
        """Union the results of separately evaluated models."""
        return cls(
            *map(
                union_all,
                zip(
                    *(
                        (result.metrics, result.deciles, result.sweep)
                        for result in results
                    ),
                    strict=True,
                ),
            )
        )

    def only(self, model_name: str | None) -> "Evaluation":
        """Filter the results to one model."""
        condition = F.col(MODEL) == F.lit(model_name)
        return Evaluation(
            self.metrics.filter(condition),
            self.deciles.filter(condition),
            self.sweep.filter(condition),
        )

    def summary(self) -> DataFrame:
        """Return one flat row of metrics per model."""
        best_threshold_expr = "best_step.threshold AS best_threshold"
        return self.metrics.selectExpr(
            MODEL,
            *CONFUSION_COLUMNS,
            *POINT_METRICS,
            "roc_auc",
            "pr_auc",
            *LIFT_METRICS,
            best_threshold_expr,
        )

    def documents(self) -> DataFrame:
        """Return one nested row per model, with its confusion matrix, classification report and best threshold."""
        entry_expr = "struct(report_row, struct(precision, recall, f1, support))"
        per_model = classification_report(self.metrics, [MODEL]).groupBy(MODEL)
        reports_df = per_model.agg(
            F.expr("max(accuracy) AS accuracy"),
            F.expr(
                f"map_from_entries(sort_array(collect_list({entry_expr}))) AS classification_report"
            ),
        )
        return self.metrics.join(reports_df, MODEL).selectExpr(
            MODEL,
            "threshold",
            *HEADLINE_METRICS,
            "accuracy",
            "array(array(tn, fp), array(fn, tp)) AS confusion_matrix",
            "classification_report",
            "best_step AS best_threshold",
        )

    def document_of(self, model_name: str | None) -> dict:
        """Return one model's nested metrics as a dict, or an empty dict if the model is not found."""
        row = self.only(model_name).documents().first()
        return row.asDict(recursive=True) if row else {}
