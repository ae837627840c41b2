"""Jobs that monitor a deployed model: feature drift, score drift and observed campaign outcomes."""

from pyspark.sql import DataFrame, SparkSession

from offerrank.operators import calibration, drift, outcomes
from offerrank.plans.campaign import rank_scored_customers
from offerrank.schema import HAS_VALID_SCORE, HOLDOUT_SCORES, RESPONSES, TEST, TRAIN
from offerrank.sources.scores import read_scored_customers
from offerrank.sources.scratch import materialize
from offerrank.sources.tables import read_table


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-feature drift between the training and scoring populations."""
    return drift.compute_feature_drift(
        read_table(spark, data_dir, TRAIN), read_table(spark, data_dir, TEST)
    )


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the campaign's score distribution with each model's holdout distribution, including unlabelled rows."""
    holdout_df = read_table(spark, data_dir, HOLDOUT_SCORES).filter(HAS_VALID_SCORE)
    return drift.compute_score_drift(holdout_df, read_scored_customers(spark, data_dir))


def campaign_response_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute response rate and lift per decile to validate the ranking against observed campaign outcomes."""
    return outcomes.response_by_decile(
        rank_scored_customers(spark, data_dir), read_table(spark, data_dir, RESPONSES)
    )


def calibration_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track calibration drift by comparing scores with observed response rates for each month."""
    return outcomes.calibration_by_month(
        read_scored_customers(spark, data_dir), read_table(spark, data_dir, RESPONSES)
    )


def calibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate scores into response probabilities using campaign outcomes; also applies to uncontacted customers."""
    scored_df = read_scored_customers(spark, data_dir)
    responses_df = read_table(spark, data_dir, RESPONSES)
    return calibration.with_calibrated_probability(
        materialize(outcomes.join_scores_with_responses(scored_df, responses_df))
    )
