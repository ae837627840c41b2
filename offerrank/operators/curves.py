"""ROC and precision-recall curves and their AUC metrics.

Exact metrics use ``count_classes_by_score``, so tied scores are aggregated before sorting. ``pr_auc`` is step-wise
average precision; it differs from MLlib's ``areaUnderPR``, which interpolates linearly between points.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerrank.operators.deciles import SCORE_DESC_KEY
from offerrank.operators.joins import SizedTable
from offerrank.operators.key_ranges import RANGE_ID, RangeEdges
from offerrank.operators.ordering import with_running_totals
from offerrank.schema import LABEL, SCORE
from offerrank.sources.scratch import materialize

# Histogram bins per unit of log-odds for the approximate metrics, covering +/- MAX_LOG_ODDS.
CELLS_PER_LOG_ODDS = 2048
MAX_LOG_ODDS = 20
ROC_AUC_ERROR = 0.002
PR_AUC_ERROR = 0.005
# Number of scores that a ``compute_average_precisions`` task sorts at a time.
SCORES_PER_RUN = 1_000_000

# Curve column name -> (SQL expression over the ``compute_curve_points`` output, value at point 0).
ROC_RATES = {
    "fpr": ("try_divide(neg_running, neg_total)", 0),
    "tpr": ("try_divide(pos_running, pos_total)", 0),
}
PR_RATES = {
    "precision": ("pos_running / (pos_running + neg_running)", 1),
    "recall": ROC_RATES["tpr"],
}


def count_classes_by_score(scores: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Count positives (``pos``) and negatives (``neg``) per group and distinct score, materialized for reuse."""
    return materialize(scores.groupBy(*groups, SCORE).agg(*_class_count_aggs()))


def _class_count_aggs() -> list[Column]:
    return [
        F.expr(f"count_if({LABEL} = 1) AS pos"),
        F.expr(f"count_if({LABEL} = 0) AS neg"),
    ]


def compute_ranking_metrics(scores: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Compute exact ``roc_auc`` (ties count half; null if a class is absent) and ``pr_auc`` (null without positives)."""
    return compute_auc_from_counts(count_classes_by_score(scores, groups), groups)


def compute_auc_from_counts(counts: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Compute the same metrics as ``compute_ranking_metrics`` from the output of ``count_classes_by_score``."""
    cumulative_df = with_running_totals(
        counts, [SCORE_DESC_KEY], ["pos", "neg"], groups
    )
    return cumulative_df.groupBy(*groups).agg(
        F.expr("sum(pos + neg) AS customers"),
        F.expr("sum(pos) AS responders"),
        F.expr(f"sum({SCORE} * (pos + neg)) / sum(pos + neg) AS avg_score"),
        F.expr(
            "try_divide(sum(neg * (pos_running - pos / 2)), DOUBLE(sum(pos)) * sum(neg)) AS roc_auc"
        ),
        F.expr(
            "try_divide(sum(pos * (pos_running / (pos_running + neg_running))), sum(pos)) AS pr_auc"
        ),
    )


def compute_average_precisions(
    scores: DataFrame, groups: Sequence[str], reference_df: DataFrame
) -> DataFrame:
    """Compute exact ``pr_auc`` in a single shuffle for many groups whose score distributions resemble ``reference_df``.

    All groups share the same range boundaries. Each task sorts its scores in runs and emits one row per group, class
    and range, with the distinct scores, their counts, and the number of higher scores in the run. Each range can then
    be evaluated independently, and frequent scores are pre-aggregated before the shuffle.
    """
    sampled_edges = RangeEdges.of(reference_df, [SCORE_DESC_KEY]).edges
    edges = np.unique(
        np.array([edge["_key0"] for edge in sampled_edges if edge], np.float64)
    )
    keys = [*groups, LABEL]
    rows_per_run = SCORES_PER_RUN

    def split_run_by_range(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grouped = (
            pa.Table.from_batches(batches)
            .group_by(keys, use_threads=False)
            .aggregate([("_key", "list")])
        )
        for group_index, sort_keys in enumerate(grouped["_key_list"]):
            values, counts = np.unique(
                sort_keys.values.to_numpy(zero_copy_only=False), return_counts=True
            )
            offsets = np.concatenate(
                [[0], np.searchsorted(values, edges, "right"), [len(values)]]
            ).astype(np.int32)
            range_columns = {
                RANGE_ID: np.arange(len(edges) + 1),
                "_before": np.append(0, counts.cumsum())[offsets[:-1]],
                "_keys": pa.ListArray.from_arrays(offsets, values),
                "_counts": pa.ListArray.from_arrays(offsets, counts.astype(np.int32)),
            }
            group_columns = {
                name: grouped[name].take(np.full(len(edges) + 1, group_index))
                for name in keys
            }
            yield from pa.table(group_columns | range_columns).to_batches()

    def split_partition_by_range(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffered_rows = [], 0
        for batch in batches:
            buffer.append(batch)
            buffered_rows += batch.num_rows
            if buffered_rows >= rows_per_run:
                yield from split_run_by_range(buffer)
                buffer, buffered_rows = [], 0
        if buffer:
            yield from split_run_by_range(buffer)

    def merge_runs(range_table: pa.Table, label: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a class's sorted keys in one range and its cumulative counts before the first key and at each key."""
        class_rows = range_table.filter(pc.equal(range_table[LABEL], label))
        values, counts = (
            pc.list_flatten(class_rows[name]).to_numpy()
            for name in ("_keys", "_counts")
        )
        order = values.argsort()
        return (
            values[order],
            np.append(class_rows["_before"].to_numpy().sum(), counts[order]).cumsum(),
        )

    def compute_partial_area(range_table: pa.Table) -> pa.Table:
        (pos_keys, cum_pos), (neg_keys, cum_neg) = merge_runs(
            range_table, 1
        ), merge_runs(range_table, 0)
        true_positives = cum_pos[np.searchsorted(pos_keys, pos_keys, "right")]
        precisions = true_positives / (
            true_positives + cum_neg[np.searchsorted(neg_keys, pos_keys, "right")]
        )
        partial_sums = {
            "_area": [(np.diff(cum_pos) * precisions).sum()],
            "_hits": [cum_pos[-1] - cum_pos[0]],
        }
        return pa.table({name: range_table[name][:1] for name in groups} | partial_sums)

    keyed_df = scores.selectExpr(
        *groups, f"BIGINT({LABEL}) AS {LABEL}", f"DOUBLE({SCORE_DESC_KEY}) AS _key"
    )
    group_ddl = "".join(
        f"`{name}` {data_type}, " for name, data_type in keyed_df.dtypes[: len(groups)]
    )
    ranges_df = keyed_df.mapInArrow(
        split_partition_by_range,
        f"{group_ddl}{LABEL} bigint, {RANGE_ID} bigint, _before bigint, _keys array<double>, _counts array<int>",
    )
    areas_df = ranges_df.groupBy(*groups, RANGE_ID).applyInArrow(
        compute_partial_area, f"{group_ddl}_area double, _hits bigint"
    )
    return areas_df.groupBy(*groups).agg(
        F.expr("try_divide(sum(_area), sum(_hits)) AS pr_auc")
    )


def compute_curve_points(scores: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Return class counts per score with running totals of ``pos``, ``neg`` and ``point`` by descending score."""
    counts = count_classes_by_score(scores, groups).selectExpr("*", "1L AS point")
    return with_running_totals(
        counts, [SCORE_DESC_KEY], ["pos", "neg", "point"], groups
    )


def roc_curve(scores: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Return ``point_no, threshold, fpr, tpr`` per distinct score, numbered by descending score after the origin."""
    return build_curve(compute_curve_points(scores, groups), groups, ROC_RATES)


def pr_curve(scores: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Return ``point_no, threshold, precision, recall`` per distinct score; point 0 is precision 1 at recall 0."""
    return build_curve(compute_curve_points(scores, groups), groups, PR_RATES)


def build_curve(
    points_df: DataFrame, groups: Sequence[str], rates: dict[str, tuple[str, int]]
) -> DataFrame:
    """Evaluate ``rates`` for each row from ``compute_curve_points``. The highest-score row also emits point 0."""
    point_rates = ", ".join(f"{rate} AS {name}" for name, (rate, _) in rates.items())
    start_rates = ", ".join(f"{start}D AS {name}" for name, (_, start) in rates.items())
    point = f"struct(point_running AS point_no, {SCORE} AS threshold, {point_rates})"
    start = f"struct(0L AS point_no, DOUBLE(NULL) AS threshold, {start_rates})"
    return points_df.selectExpr(
        *groups,
        f"inline(IF(point_running = 1, array({start}, {point}), array({point})))",
    )


def approximate_ranking_metrics(scores: DataFrame, group: str) -> DataFrame:
    """Estimate ``roc_auc`` and ``pr_auc`` per non-null ``group``, within ``ROC_AUC_ERROR`` and ``PR_AUC_ERROR``.

    One scan counts each class in narrow log-odds bins. Only the ordering within a bin is lost, so the best-case and
    worst-case orderings bound the error. The rare groups that exceed the tolerance fall back to exact computation.
    """
    estimates = SizedTable.of(_estimate_auc_with_bounds(scores, group))
    columns = [group, "customers", "responders", "roc_auc", "pr_auc"]
    exceeds_tolerance = (
        f"coalesce(roc_error > {ROC_AUC_ERROR} OR pr_error > {PR_AUC_ERROR}, false)"
    )
    accepted_df = estimates.rows.filter(f"NOT {exceeds_tolerance}").select(*columns)
    fallback_groups = estimates.narrow(
        lambda df: df.filter(exceeds_tolerance).select(group)
    )
    if fallback_groups.rows.isEmpty():
        return accepted_df
    return accepted_df.unionByName(
        compute_ranking_metrics(
            fallback_groups.join_to(scores, group, "left_semi"), [group]
        ).select(*columns)
    )


def _estimate_auc_with_bounds(scores: DataFrame, group: str) -> DataFrame:
    epsilon = f"exp(-{MAX_LOG_ODDS})"
    bin_col = F.expr(
        f"floor({CELLS_PER_LOG_ODDS} * ln(({SCORE} + {epsilon}) / (1 - {SCORE} + {epsilon}))) AS cell"
    )
    bins_df = scores.groupBy(group, bin_col).agg(
        *_class_count_aggs(), F.expr(f"min({SCORE}) = max({SCORE}) AS tied")
    )
    # Each window partition has at most 2 * MAX_LOG_ODDS * CELLS_PER_LOG_ODDS bins, regardless of the group's row count.
    window = f"OVER (PARTITION BY {group} ORDER BY cell DESC ROWS UNBOUNDED PRECEDING)"
    cumulative_df = bins_df.selectExpr(
        "*", f"sum(pos) {window} AS tp", f"sum(neg) {window} AS fp"
    )
    precision_bounds_df = cumulative_df.selectExpr(
        "*",
        "IF(tied, tp / (tp + fp), (tp - pos + 1) / (tp - pos + 1 + fp)) AS worst",
        "IF(tied, tp / (tp + fp), try_divide(tp, tp + fp - neg)) AS best",
    )
    pair_count = "DOUBLE(sum(pos)) * sum(neg)"
    return precision_bounds_df.groupBy(group).agg(
        F.expr("sum(pos + neg) AS customers"),
        F.expr("sum(pos) AS responders"),
        F.expr(f"try_divide(sum(neg * (tp - pos / 2)), {pair_count}) AS roc_auc"),
        F.expr(
            f"try_divide(sum(IF(tied, 0, neg * (pos / 2))), {pair_count}) AS roc_error"
        ),
        F.expr("try_divide(sum(pos * (best + worst) / 2), sum(pos)) AS pr_auc"),
        F.expr("try_divide(sum(pos * (best - worst) / 2), sum(pos)) AS pr_error"),
    )
