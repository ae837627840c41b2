"""Jobs that evaluate models on their logged holdout scores.

Jobs use rows with a response of 0 or 1 and a score in [0, 1], including duplicates, and evaluate all models at once.
``data_dir`` can also be a run's output directory, in which case that run's holdout scores are evaluated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerrank.operators import calibration, curves, lift, logged_scores, thresholds
from offerrank.operators.evaluation import (
    SELECTION_METRICS,
    Evaluation,
    RankingQuality,
    get_selected_model,
    with_model_rank,
)
from offerrank.schema import MODEL, TRAIN
from offerrank.session import run_concurrently
from offerrank.sources.csv_files import write_csv
from offerrank.sources.files import safe_overwrite_writer
from offerrank.sources.reports import (
    CAMPAIGN_REPORT,
    DECILE_REPORT,
    THRESHOLD_REPORT,
    ReportStore,
)
from offerrank.sources.scores import read_holdout_scores
from offerrank.sources.scratch import materialize, resolve_output_dir
from offerrank.sources.tables import read_table


def confusion_matrix(
    spark: SparkSession, data_dir: str, threshold: float = thresholds.DEFAULT_THRESHOLD
) -> DataFrame:
    """Compute each model's confusion matrix, precision, recall, F1 and balanced accuracy at ``threshold``."""
    scores_df = read_holdout_scores(spark, data_dir)
    return thresholds.with_point_metrics(
        thresholds.confusion_matrix(scores_df, [MODEL], threshold)
    )


def classification_report(
    spark: SparkSession, data_dir: str, threshold: float = thresholds.DEFAULT_THRESHOLD
) -> DataFrame:
    """Compute each model's per-class precision, recall, F1 and support at ``threshold``, plus averages and accuracy."""
    confusion_df = thresholds.confusion_matrix(
        read_holdout_scores(spark, data_dir), [MODEL], threshold
    )
    return thresholds.classification_report(confusion_df, [MODEL])


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's precision, recall, F1 and balanced accuracy at 19 thresholds from 0.05 to 0.95."""
    return thresholds.threshold_sweep(
        read_holdout_scores(spark, data_dir), [MODEL]
    ).drop(*thresholds.CONFUSION_COLUMNS)


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sweep threshold that maximizes F1 for each model, with its confusion matrix."""
    return thresholds.best_threshold(
        thresholds.threshold_sweep(read_holdout_scores(spark, data_dir), [MODEL]),
        [MODEL],
    )


def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC-AUC and non-interpolated average precision."""
    return curves.compute_ranking_metrics(
        read_holdout_scores(spark, data_dir), [MODEL]
    ).drop("avg_score")


def approx_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's ROC-AUC within 0.002 and average precision within 0.005, usually in a single scan."""
    return curves.approximate_ranking_metrics(
        read_holdout_scores(spark, data_dir), MODEL
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all points of each model's ROC curve."""
    return curves.roc_curve(read_holdout_scores(spark, data_dir), [MODEL])


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all points of each model's precision-recall curve."""
    return curves.pr_curve(read_holdout_scores(spark, data_dir), [MODEL])


def calibration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute predicted and observed response rates in ten exact quantile bins of each model's scores."""
    return calibration.calibration_curve(read_holdout_scores(spark, data_dir), MODEL)


def approx_calibration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute predicted and observed response rates in ten approximate quantile bins, for very large holdout sets."""
    return calibration.approximate_calibration_curve(
        read_holdout_scores(spark, data_dir), MODEL
    )


def decile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each model's lift and cumulative gain table by score decile."""
    return lift.build_decile_table(read_holdout_scores(spark, data_dir), [MODEL])


def capture_rates(
    spark: SparkSession,
    data_dir: str,
    percents: tuple[int, ...] = lift.CAPTURE_PERCENTS,
) -> DataFrame:
    """Compute each model's top-decile lift and the share of responders in the top N%, for each N in ``percents``."""
    return lift.summarize_lift(decile_table(spark, data_dir), [MODEL], percents)


def lift_gain_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points of each model's lift and cumulative gain curves."""
    return lift.lift_gain_curve(decile_table(spark, data_dir), [MODEL])


def select_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank models by average precision, breaking ties by ROC-AUC, top-decile lift and name, and flag the best one."""
    metrics_df = RankingQuality.of(read_holdout_scores(spark, data_dir)).metrics()
    return with_model_rank(metrics_df.select(MODEL, *SELECTION_METRICS))


def campaign_targeting(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a report of the responders reached by targeting the best model's top three deciles."""
    ranking_quality = RankingQuality.of(read_holdout_scores(spark, data_dir))
    selected_model = get_selected_model(with_model_rank(ranking_quality.metrics()))
    reach_df = lift.compute_campaign_reach(
        ranking_quality.deciles.filter(F.col(MODEL) == F.lit(selected_model)), [MODEL]
    )
    ReportStore(spark, resolve_output_dir(spark, output_dir)).write(
        CAMPAIGN_REPORT, reach_df
    )
    return reach_df


def publish_validation_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: float = thresholds.DEFAULT_THRESHOLD,
) -> DataFrame:
    """Publish each model's metrics JSON and its decile, threshold and campaign reports; return summary metrics."""
    evaluation = Evaluation.of(read_holdout_scores(spark, data_dir), threshold)
    publish_evaluation(
        evaluation, ReportStore(spark, resolve_output_dir(spark, output_dir))
    )
    return evaluation.summary()


def publish_evaluation(evaluation: Evaluation, reports: ReportStore) -> None:
    """Write the decile, threshold and campaign reports as CSV, and the nested metrics as JSON partitioned by model."""
    report_dfs = {
        DECILE_REPORT: evaluation.deciles,
        THRESHOLD_REPORT: evaluation.sweep,
        CAMPAIGN_REPORT: lift.compute_campaign_reach(evaluation.deciles, [MODEL]),
    }
    documents_df = evaluation.documents().withColumn("model", F.col(MODEL))
    writer = safe_overwrite_writer(
        documents_df, f"{reports.output_dir}/reports/model_metrics"
    ).partitionBy("model")
    run_concurrently(
        reports.spark,
        lambda: reports.write_all(report_dfs),
        lambda: writer.save(format="json", ignoreNullFields=False),
    )


def export_validation_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each model's holdout customers with attributes, label, score, decile and recommended action."""
    scores_df = read_holdout_scores(spark, data_dir)
    customers_df = read_table(spark, data_dir, TRAIN)
    ranked_df = materialize(logged_scores.rank_with_attributes(scores_df, customers_df))
    write_csv(
        ranked_df,
        f"{resolve_output_dir(spark, output_dir)}/predictions/logged_validation_scores",
    )
    return ranked_df


def segment_model_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute holdout ranking metrics per opportunity segment and per sales channel to find where models underperform."""
    scores_df = read_holdout_scores(spark, data_dir)
    customers_df = read_table(spark, data_dir, TRAIN)
    return logged_scores.evaluate_by_segment(scores_df, customers_df)
