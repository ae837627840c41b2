"""Tests for evaluation metrics, the error bounds of their approximations, and published reports."""

import json

import numpy as np
import pytest

from offerrank.errors import MissingInputError
from offerrank.operators import curves, lift, thresholds
from offerrank.operators.evaluation import with_model_rank
from offerrank.plans import campaign, evaluation, evaluation_sql
from offerrank.plans.shared_sql import VALID_SCORE
from offerrank.session import create_local_dataframe
from offerrank.sources.reports import (
    CAMPAIGN_REPORT,
    DECILE_REPORT,
    RANKED_CUSTOMERS,
    THRESHOLD_REPORT,
    ReportStore,
)
from tests import brute_force
from tests.odd_tables import read_sample_rows
from tests.support import (
    as_pandas,
    as_tuples,
    assert_matches_sql,
    read_csv_export,
    run_sql,
    create_partitioned_df,
)

SCORES_SCHEMA = "model_name string, id bigint, response bigint, propensity_score double"


def create_scores_df(spark, labels, scores):
    return create_partitioned_df(
        spark,
        [
            ("m", customer_id, *pair)
            for customer_id, pair in enumerate(zip(labels, scores))
        ],
        SCORES_SCHEMA,
    )


def assert_near_quantile(values, estimate, quantile):
    assert (values < estimate).sum() <= (quantile + 0.001) * len(values) + 1
    assert (values <= estimate).sum() >= (quantile - 0.001) * len(values) - 1


def test_average_precision_is_stepwise(spark):
    metrics = curves.compute_ranking_metrics(
        create_scores_df(spark, [0, 0, 1, 1], [0.1, 0.4, 0.35, 0.8])
    ).first()
    assert (metrics.roc_auc, metrics.pr_auc) == pytest.approx((0.75, 5 / 6))


def test_auc_metrics_match_brute_force_with_many_ties(spark):
    rng = np.random.default_rng(1)
    scores = rng.random(2_000).round(2)
    labels = (rng.random(2_000) < scores).astype(int)
    metrics = curves.compute_ranking_metrics(
        create_scores_df(spark, labels, scores)
    ).first()
    assert metrics.roc_auc == pytest.approx(brute_force.roc_auc(labels, scores))
    assert metrics.pr_auc == pytest.approx(
        brute_force.average_precision(labels, scores)
    )


def test_point_metrics_for_known_confusion_matrix(spark):
    confusion_df = create_local_dataframe(
        spark,
        [(44_955, 21_925, 634, 8_708)],
        "tn bigint, fp bigint, fn bigint, tp bigint",
    )
    metrics = (
        thresholds.with_point_metrics(confusion_df)
        .select(*thresholds.POINT_METRICS)
        .first()
    )
    assert tuple(metrics) == pytest.approx(
        (0.284269, 0.932134, 0.435672, 0.802154), abs=1e-6
    )
    weighted_avg = (
        thresholds.classification_report(confusion_df)
        .where("report_row = 'weighted avg'")
        .first()
    )
    assert tuple(weighted_avg)[1:] == pytest.approx(
        (0.900075, 0.704036, 0.754838, 76_222, 0.704036), abs=1e-6
    )


def test_lift_for_known_decile_table(spark):
    sizes = [7_623, *[7_622] * 8, 7_623]
    responders = [3_013, 2_430, 1_975, 1_271, 560, 83, 7, 1, 0, 2]
    labels = [
        int(i < count)
        for size, count in zip(sizes, responders, strict=True)
        for i in range(size)
    ]
    deciles_df = lift.build_decile_table(
        create_scores_df(spark, labels, np.linspace(1, 0, len(labels)))
    )
    assert as_tuples(
        deciles_df.orderBy("propensity_decile").select("customers", "responders")
    ) == [*zip(sizes, responders)]
    summary = lift.summarize_lift(deciles_df, percents=[5, 20, 25, 30]).first()
    assert tuple(summary) == pytest.approx(
        (3.224881, 0.322522, 0.582638, 0.582638, 0.794048), abs=1e-6
    )


def test_models_are_ranked_by_three_metrics_then_by_name(spark):
    rows = [
        ("e", None, None, None),
        ("d", 0.3, 0.9, 1),
        ("c", 0.4, 0.7, 1),
        ("b", 0.4, 0.7, 1),
        ("f", 0.4, 0.7, 2),
    ]
    metrics_df = create_local_dataframe(
        spark,
        rows,
        "model_name string, pr_auc double, roc_auc double, top_decile_lift double",
    )
    assert (
        "".join(
            as_pandas(with_model_rank(metrics_df)).sort_values("model_rank").model_name
        )
        == "fbcde"
    )


def test_approximate_auc_metrics_are_within_error_bounds(spark, medium_dir):
    approximate = as_pandas(
        evaluation.approx_ranking_metrics(spark, medium_dir)
    ).sort_values("model_name")
    exact = (
        run_sql(medium_dir, evaluation_sql.RANKING_METRICS)
        .to_pandas()
        .sort_values("model_name")
    )
    for column, tolerance in {
        "customers": 0,
        "responders": 0,
        "roc_auc": 0.002,
        "pr_auc": 0.005,
    }.items():
        np.testing.assert_allclose(
            approximate[column], exact[column], atol=tolerance, rtol=0
        )


def test_approximate_auc_metrics_are_accurate_when_all_scores_share_one_bin(spark):
    labels = [0] * 300 + [1] * 100
    metrics_df = curves.approximate_ranking_metrics(
        create_scores_df(spark, labels, 0.3 + np.arange(400) * 1e-12), "model_name"
    )
    assert as_tuples(metrics_df) == [("m", 400, 100, 1.0, 1.0)]


def test_approximate_calibration_is_exact_given_its_bin_edges(spark, odd_dir):
    curve = as_pandas(evaluation.approx_calibration_curve(spark, odd_dir))
    holdout_scores = run_sql(
        odd_dir, f"FROM holdout_scores WHERE response IN (0, 1) AND {VALID_SCORE}"
    ).to_pandas()
    for model_name, rows in holdout_scores.groupby("model_name"):
        bins = curve[curve.model_name == model_name].sort_values("bin_no")
        assert (
            list(bins.bin_no) == list(range(10))
            and bins.upper_edge.iloc[-1] == rows.propensity_score.max()
        )
        bin_indices = np.searchsorted(bins.upper_edge, rows.propensity_score)
        for actual in bins.itertuples():
            assert_near_quantile(
                rows.propensity_score, actual.upper_edge, (actual.bin_no + 1) / 10
            )
            bin_rows = rows[bin_indices == actual.bin_no]
            expected = (
                len(bin_rows),
                bin_rows.propensity_score.mean(),
                bin_rows.response.mean(),
            )
            assert (
                actual.customers,
                actual.avg_score,
                actual.observed_rate,
            ) == pytest.approx(expected, nan_ok=True)


def test_approximate_deciles_assign_tied_scores_to_same_decile(spark, odd_dir):
    rows = as_pandas(campaign.approx_propensity_deciles(spark, odd_dir))
    assert (
        len(rows)
        == run_sql(odd_dir, f"FROM scored_customers WHERE {VALID_SCORE}").num_rows
    )
    tolerance = 0.001 + 1 / len(rows)
    for score, tied_rows in rows.groupby("propensity_score"):
        (decile,) = set(tied_rows.propensity_decile)
        assert (rows.propensity_score > score).mean() <= decile / 10 + tolerance
        assert (rows.propensity_score >= score).mean() >= (decile - 1) / 10 - tolerance


def test_rerun_overwrites_validation_reports(spark, small_dir, odd_dir, tmp_path):
    evaluation.publish_validation_reports(spark, odd_dir, str(tmp_path))
    rerun_df = evaluation.publish_validation_reports(spark, small_dir, str(tmp_path))
    summary_by_model = {row.model_name: row for row in rerun_df.collect()}
    report_store = ReportStore(spark, str(tmp_path))
    assert_matches_sql(
        report_store.read(DECILE_REPORT), small_dir, evaluation_sql.DECILE_TABLE
    )
    assert len(read_csv_export(report_store.path(THRESHOLD_REPORT))) == 19 * len(
        summary_by_model
    )
    assert {
        row["propensity_decile"]
        for row in read_csv_export(report_store.path(CAMPAIGN_REPORT))
    } == {"1", "2", "3"}
    files = (tmp_path / "reports" / "model_metrics").glob("model=*/*.json")
    json_reports = [json.loads(file.read_text()) for file in files]
    assert sorted(report["model_name"] for report in json_reports) == sorted(
        summary_by_model
    )
    for report in json_reports:
        row = summary_by_model[report["model_name"]]
        assert report["confusion_matrix"] == [[row.tn, row.fp], [row.fn, row.tp]]
        assert report["best_threshold"]["threshold"] == row.best_threshold
        assert (
            report["classification_report"]["macro avg"]["support"]
            == row.tn + row.fp + row.fn + row.tp
        )


def test_each_audience_is_exported_to_its_own_partition(
    spark, small_dir, odd_dir, tmp_path
):
    campaign.export_audiences(spark, odd_dir, str(tmp_path))
    audience_sizes = as_pandas(
        campaign.export_audiences(spark, small_dir, str(tmp_path))
    ).audience_name.value_counts()
    partition_dirs = (tmp_path / "audiences").glob("audience_name=*")
    dirs_by_audience = {path.name.partition("=")[2]: path for path in partition_dirs}
    saved_audiences = [
        row["audience_name"] for row in read_sample_rows("audience_filters")
    ]
    assert {
        name: len(read_csv_export(path)) for name, path in dirs_by_audience.items()
    } == {name: audience_sizes.get(name, 0) for name in saved_audiences}
    headers = [
        next(path.glob("part-*.csv")).read_text().partition("\n")[0]
        for path in dirs_by_audience.values()
    ]
    assert len(audience_sizes) < len(saved_audiences) and set(headers) == {
        ",".join(RANKED_CUSTOMERS.columns)
    }


def test_ad_hoc_filter_with_empty_list_matches_no_customers(spark, small_dir):
    assert campaign.filter_audience(spark, small_dir, genders=[]).isEmpty()
    audience = as_pandas(
        campaign.filter_audience(spark, small_dir, genders=["Female"], deciles=[7])
    )
    assert set(zip(audience.gender, audience.propensity_decile)) == {("Female", 7)}


def test_headline_kpis_error_names_missing_reports(spark, tmp_path):
    with pytest.raises(MissingInputError, match="model_comparison"):
        campaign.compute_headline_kpis(ReportStore(spark, str(tmp_path)))
