"""Classification metrics at decision thresholds. A score at or above the threshold predicts response 1.

Score inputs have a ``propensity_score`` and either a ``response`` or the class counts ``pos`` and ``neg``, as returned
by ``curves.count_classes_by_score``. All ``groups`` are evaluated in one pass.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerrank.functions.values import safe_divide, sql_double
from offerrank.schema import LABEL, SCORE

DEFAULT_THRESHOLD = 0.5
# Scores are compared with these unrounded thresholds; only the reported threshold is rounded.
SWEEP_THRESHOLDS = tuple(np.linspace(0.05, 0.95, 19).tolist())

CONFUSION_COLUMNS = ("tn", "fp", "fn", "tp")
POINT_METRICS = ("precision", "recall", "f1", "balanced_accuracy")


def _with_label_indicators(scores_df: DataFrame) -> DataFrame:
    if LABEL not in scores_df.columns:
        return scores_df
    return scores_df.withColumns(
        {"pos": F.expr(f"INT({LABEL} = 1)"), "neg": F.expr(f"INT({LABEL} = 0)")}
    )


def _confusion_count_exprs(threshold: float) -> list[str]:
    fp, tp = (
        f"coalesce(sum(IF({SCORE} >= {sql_double(threshold)}, {count_col}, 0)), 0)"
        for count_col in ("neg", "pos")
    )
    return [
        f"coalesce(sum(neg), 0) - {fp} AS tn",
        f"{fp} AS fp",
        f"coalesce(sum(pos), 0) - {tp} AS fn",
        f"{tp} AS tp",
    ]


def _class_metrics(tp: str, fp: str, fn: str) -> dict[str, Column]:
    return {
        "precision": safe_divide(tp, f"{tp} + {fp}"),
        "recall": safe_divide(tp, f"{tp} + {fn}"),
        "f1": safe_divide(f"2 * {tp}", f"2 * {tp} + {fp} + {fn}"),
    }


def confusion_matrix(
    scores_df: DataFrame,
    groups: Sequence[str] = (),
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Compute the confusion matrix counts ``tn, fp, fn, tp`` for each group."""
    return (
        _with_label_indicators(scores_df)
        .groupBy(*groups)
        .agg(*map(F.expr, _confusion_count_exprs(threshold)))
    )


def with_point_metrics(confusion_df: DataFrame) -> DataFrame:
    """Add precision, recall and F1 (0 on division by zero), and balanced accuracy over the classes present."""
    sensitivity = "try_divide(tp, tp + fn)"
    specificity = "try_divide(tn, tn + fp)"
    balanced_accuracy = F.expr(
        f"coalesce(({sensitivity} + {specificity}) / 2, {sensitivity}, {specificity})"
    )
    return confusion_df.withColumns(
        {**_class_metrics("tp", "fp", "fn"), "balanced_accuracy": balanced_accuracy}
    )


def threshold_sweep(
    scores_df: DataFrame,
    groups: Sequence[str] = (),
    thresholds: Sequence[float] = SWEEP_THRESHOLDS,
) -> DataFrame:
    """Compute the confusion matrix and point metrics at each threshold, indexed by ``step_no``."""
    steps_sql = ", ".join(
        f"struct({step}L AS step_no, {sql_double(round(threshold, 2))} AS threshold, {', '.join(_confusion_count_exprs(threshold))})"
        for step, threshold in enumerate(thresholds)
    )
    counts_df = (
        _with_label_indicators(scores_df)
        .groupBy(*groups)
        .agg(F.expr(f"array({steps_sql}) AS steps"))
    )
    return with_point_metrics(counts_df.selectExpr(*groups, "inline(steps)"))


def best_threshold(sweep_df: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Select the sweep step with the highest F1, breaking ties by highest balanced accuracy, then lowest threshold."""
    fields = ", ".join(["threshold", *POINT_METRICS, *CONFUSION_COLUMNS])
    best_step = F.expr(
        f"max_by(struct({fields}), struct(f1, balanced_accuracy, -step_no)) AS best"
    )
    return sweep_df.groupBy(*groups).agg(best_step).select(*groups, "best.*")


def classification_report(
    confusion_df: DataFrame, groups: Sequence[str] = ()
) -> DataFrame:
    """Return metrics for each class present in the labels or predictions, plus their macro and weighted averages."""
    class_counts_expr = """inline(array(
        struct('0' AS class_name, tn AS hits, fn AS false_alarms, fp AS misses),
        struct('1' AS class_name, tp AS hits, fp AS false_alarms, fn AS misses)))"""
    per_class_df = (
        confusion_df.selectExpr(
            *groups,
            "try_divide(tn + tp, tn + fp + fn + tp) AS accuracy",
            class_counts_expr,
        )
        .filter("hits + false_alarms + misses > 0")
        .withColumns(
            {
                **_class_metrics("hits", "false_alarms", "misses"),
                "support": F.expr("hits + misses"),
            }
        )
    )
    weights_expr = "explode(map(class_name, 1L, 'macro avg', 1L, 'weighted avg', support)) AS (report_row, weight)"
    weighted_means = [
        F.expr(f"sum(weight * {name}) / sum(weight) AS {name}")
        for name in ("precision", "recall", "f1")
    ]
    return (
        per_class_df.selectExpr("*", weights_expr)
        .groupBy(*groups, "report_row")
        .agg(
            *weighted_means,
            F.expr("sum(support) AS support"),
            F.expr("max(accuracy) AS accuracy"),
        )
    )
