"""Compare each job that has a SQL equivalent with its reference query on edge-case, heavily skewed and empty tables."""

import pytest

from offerrank.plans import (
    campaign,
    campaign_sql,
    evaluation,
    evaluation_sql,
    features_sql,
    monitoring,
    monitoring_sql,
    uploads,
    uploads_sql,
)
from offerrank.session import session_setting
from offerrank.streaming import customers, outcomes, results_sql
from tests.support import assert_matches_sql, executed_plans, get_query_plan

SQL_BY_JOB = {
    evaluation.confusion_matrix: evaluation_sql.CONFUSION_MATRIX,
    evaluation.classification_report: evaluation_sql.CLASSIFICATION_REPORT,
    evaluation.threshold_sweep: evaluation_sql.THRESHOLD_SWEEP,
    evaluation.best_threshold: evaluation_sql.BEST_THRESHOLD,
    evaluation.ranking_metrics: evaluation_sql.RANKING_METRICS,
    evaluation.roc_curve: evaluation_sql.ROC_CURVE,
    evaluation.pr_curve: evaluation_sql.PR_CURVE,
    evaluation.calibration_curve: evaluation_sql.CALIBRATION_CURVE,
    evaluation.decile_table: evaluation_sql.DECILE_TABLE,
    evaluation.capture_rates: evaluation_sql.CAPTURE_RATES,
    evaluation.lift_gain_curve: evaluation_sql.LIFT_GAIN_CURVE,
    evaluation.select_best_model: evaluation_sql.MODEL_RANKING,
    evaluation.campaign_targeting: evaluation_sql.BEST_MODEL_REACH,
    evaluation.publish_validation_reports: evaluation_sql.VALIDATION_METRICS,
    evaluation.export_validation_scores: evaluation_sql.VALIDATION_SCORES,
    evaluation.segment_model_performance: evaluation_sql.RANKING_METRICS_BY_SEGMENT,
    campaign.propensity_deciles: campaign_sql.PROPENSITY_DECILES,
    campaign.propensity_report: campaign_sql.PROPENSITY_REPORT,
    campaign.campaign_priority_mix: campaign_sql.PRIORITY_MIX,
    campaign.facet_values: campaign_sql.FACET_VALUES,
    campaign.filter_audience: campaign_sql.DEFAULT_AUDIENCE,
    campaign.top_customers: campaign_sql.TOP_CUSTOMERS,
    campaign.segment_summary: campaign_sql.SEGMENT_SUMMARY,
    campaign.audience_kpis: campaign_sql.AUDIENCE_KPIS,
    campaign.score_histogram: campaign_sql.SCORE_HISTOGRAM,
    campaign.segment_hierarchy: campaign_sql.SEGMENT_HIERARCHY,
    campaign.export_audiences: campaign_sql.AUDIENCE_MEMBERS,
    campaign.executive_summary: campaign_sql.HEADLINE_FIGURES,
    monitoring.feature_drift: monitoring_sql.FEATURE_DRIFT,
    monitoring.score_drift: monitoring_sql.SCORE_DRIFT,
    monitoring.campaign_response_by_decile: monitoring_sql.RESPONSE_BY_DECILE,
    monitoring.calibration_drift: monitoring_sql.CALIBRATION_BY_MONTH,
    uploads.upload_header_check: uploads_sql.HEADER_CHECKS,
    uploads.ingest_uploads: uploads_sql.ACCEPTED_LINES,
    uploads.null_export_gate: uploads_sql.UPLOAD_COMPLETENESS,
    uploads.upsert_uploaded_customers: uploads_sql.MERGED_CUSTOMERS,
    customers.stream_encoding_refresh: features_sql.ENCODING_MAP,
    customers.stream_upload_quality: results_sql.DAILY_UPLOAD_QUALITY,
    outcomes.stream_latest_outcomes: results_sql.LATEST_OUTCOMES,
    outcomes.stream_daily_response: results_sql.DAILY_RESPONSE,
}

UNWANTED_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)


def job_name(job):
    return job.__name__


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=job_name)
def test_job_matches_sql_on_edge_case_tables(spark, odd_dir, job):
    # Use a time zone far from UTC to expose dates that depend on the session time zone.
    with session_setting(
        spark, "spark.sql.session.timeZone", "Pacific/Auckland"
    ), executed_plans(spark) as plans:
        assert_matches_sql(job(spark, odd_dir), odd_dir, SQL_BY_JOB[job])
    assert plans and not [
        operator for operator in UNWANTED_OPERATORS if operator in "".join(plans)
    ]


def test_predicate_pushdown_and_column_pruning(spark, small_dir):
    plan = get_query_plan(evaluation.threshold_sweep(spark, small_dir))
    assert (
        "ReadSchema: struct<model_name:string,response:bigint,propensity_score:double>"
        in plan
    )
    assert "In(response, [0,1])" in plan
    assert "LessThanOrEqual(propensity_score,1.0)" in plan
