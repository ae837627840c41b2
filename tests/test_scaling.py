"""Scalability tests: table size checks, skew handling and a bounded number of passes over the data."""

import re
from contextlib import ExitStack

import numpy as np
import pytest
from pyspark.sql import functions as F

from offerrank.operators import curves, joins, quality
from offerrank.operators.encoding import TargetEncoder
from offerrank.operators.joins import SizedTable
from offerrank.plans import retraining, uploads
from offerrank.schema import SCORE, UPLOADS
from offerrank.session import session_setting
from offerrank.sources.tables import RawBundle
from offerrank.sources.upsert_table import UpsertTable
from tests import brute_force
from tests.odd_tables import HEADER, add_table_file, line, make_upload
from tests.support import (
    ConcurrencyTrackingLogistic,
    as_tuples,
    executed_plans,
    get_query_plan,
    read_csv_export,
    create_partitioned_df,
)

# Lower the AQE thresholds so that a few thousand rows count as a skewed partition.
SKEW_SETTINGS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture
def eager_skew_handling(spark, nothing_is_small):
    with ExitStack() as stack:
        for setting in SKEW_SETTINGS.items():
            stack.enter_context(session_setting(spark, *setting))
        yield


@pytest.fixture
def one_hot_key(spark):
    """Return a skewed DataFrame in which a third of the rows have key 57."""
    return spark.range(0, 30_000, numPartitions=6).selectExpr(
        "IF(id % 3 = 0, 57, id) AS key", "xxhash64(id) AS noise"
    )


@pytest.mark.parametrize("row_limit", [10, 1_000])
def test_sized_table_evaluates_input_once(spark, monkeypatch, row_limit):
    monkeypatch.setattr(joins, "SMALL_TABLE_ROWS", row_limit)
    udf_calls = spark.sparkContext.accumulator(0)
    table = SizedTable.of(
        spark.range(100).select(
            F.udf(lambda x: udf_calls.add(1) or x, "long")("id").alias("id")
        )
    )
    assert (
        table.small,
        sum(row.id for row in table.rows.collect()),
        udf_calls.value,
    ) == (row_limit > 100, 4_950, 100)


@pytest.mark.parametrize(
    "wide", ["repeat('x', 1000)", "array(struct(repeat('x', 1000) AS note))"]
)
def test_sized_table_does_not_collect_rows_over_byte_limit(spark, monkeypatch, wide):
    df = spark.range(10).selectExpr(f"{wide} AS level")
    monkeypatch.setattr(joins, "SMALL_TABLE_BYTES", 5_000)
    monkeypatch.setattr(
        type(df), "toArrow", lambda _: pytest.fail("The rows were fetched")
    )
    table = SizedTable.of(df)
    assert not table.small and table.rows.count() == 10


def test_target_encoder_uses_skew_join_when_encodings_are_too_large_to_broadcast(
    spark, one_hot_key, eager_skew_handling
):
    df = one_hot_key.selectExpr(
        "STRING(key) AS channel", "noise", "pmod(noise, 2) AS response"
    )
    encoder = TargetEncoder(("channel",)).fit(df)
    with executed_plans(spark) as plans:
        assert len(as_tuples(encoder.transform(df))) == 30_000
    assert "skew=true" in "".join(plans)


def test_merging_upserts_with_snapshot_uses_skew_join_for_hot_key(
    spark, one_hot_key, eager_skew_handling, tmp_path
):
    table = UpsertTable(spark, str(tmp_path), "key bigint, noise bigint", ("key",))
    table.replace(one_hot_key)
    table.upsert(spark.range(1, 3).selectExpr("id AS key", "0L AS noise"))
    with executed_plans(spark) as plans:
        assert len(as_tuples(table.read())) == 30_000
    assert "skew=true" in "".join(plans)


def test_null_export_gate_uses_skew_join_for_large_upload(
    spark, eager_skew_handling, tmp_path
):
    sizes = {0: 30_000} | dict.fromkeys(range(1, 40), 20)
    add_table_file(
        tmp_path,
        UPLOADS,
        [
            make_upload(upload_id, HEADER, *map(line, range(size)))
            for upload_id, size in sizes.items()
        ],
    )
    with executed_plans(spark) as plans:
        uploads.null_export_gate(spark, str(tmp_path), str(tmp_path))
    assert "(skew=true) LeftSemi" in "".join(plans)
    assert len(read_csv_export(tmp_path / "complete_uploads")) == sum(sizes.values())


@pytest.mark.parametrize("share_of_one_score", [0, 0.35])
def test_average_precisions_for_multiple_variants_use_single_shuffle(
    spark, share_of_one_score
):
    rng = np.random.default_rng(8)
    scores = np.where(
        rng.random((3, 2_000)) < share_of_one_score,
        0.5,
        rng.random((3, 2_000)).round(3),
    )
    labels = (rng.random((3, 2_000)) < scores).astype(int)
    rows = [
        (variant, label, score)
        for variant in range(3)
        for label, score in zip(labels[variant], scores[variant])
    ]
    scored_df = create_partitioned_df(
        spark, rows, f"variant int, response bigint, {SCORE} double"
    )
    metrics_df = curves.compute_average_precisions(
        scored_df, ["variant"], scored_df.filter("variant = 0")
    )
    with executed_plans(spark) as plans:
        actual = dict(as_tuples(metrics_df))
    assert actual == pytest.approx(
        {
            variant: brute_force.average_precision(labels[variant], scores[variant])
            for variant in range(3)
        }
    )
    assert (
        "".join(plans).partition("== Initial Plan ==")[0].count("LocalTableScan") == 1
    )


def test_average_precisions_merge_sorted_runs_without_window(spark, monkeypatch):
    monkeypatch.setattr(curves, "SCORES_PER_RUN", 200)
    rng = np.random.default_rng(9)
    scores = rng.random(3_000).round(2)
    labels = (rng.random(3_000) < scores).astype(int)
    rows = [("mixed", *row) for row in zip(labels, scores)] + [
        ("nobody", 0, 0.5),
        (None, 1, 2.0),
    ]
    scored_df = create_partitioned_df(
        spark, rows, f"variant string, response bigint, {SCORE} double"
    )
    with session_setting(
        spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "70"
    ), executed_plans(spark) as plans:
        actual = dict(
            as_tuples(
                curves.compute_average_precisions(scored_df, ["variant"], scored_df)
            )
        )
    assert actual == {
        "mixed": pytest.approx(brute_force.average_precision(labels, scores)),
        "nobody": None,
        None: 1,
    }
    assert "Window" not in "".join(plans)


def test_current_and_retrained_models_are_fitted_sequentially(
    spark, small_dir, tmp_path
):
    tracking_candidate = ConcurrencyTrackingLogistic()
    retraining.retrain_with_outcomes(
        spark, small_dir, str(tmp_path), tracking_candidate
    )
    assert tracking_candidate.at_once == [1, 1]


def get_id_partition_counts(plan):
    """Return the partition counts that a query plan uses to repartition by id."""
    return set(
        map(
            int,
            re.findall(r"hashpartitioning\(id#\d+L, (\d+)\), REPARTITION_BY_NUM", plan),
        )
    )


def test_find_duplicate_ids_bounds_partition_size(one_hot_key, monkeypatch):
    monkeypatch.setattr(quality, "DIGESTS_PER_TASK", 300)
    df = one_hot_key.selectExpr(
        "CASE WHEN key > 5 THEN key WHEN key > 2 THEN 4 END AS id", "key % 2 AS age"
    )
    duplicates_df = quality.find_duplicate_ids({"customers": df})
    assert get_id_partition_counts(get_query_plan(duplicates_df)) == {100}
    assert {row[1:4] for row in as_tuples(duplicates_df)} == {
        (57, 10_000, 1),
        (4, 2, 2),
        (None, 2, 2),
    }


def test_audit_ids_bounds_partition_size(one_hot_key, monkeypatch):
    monkeypatch.setattr(quality, "DIGESTS_PER_TASK", 900)
    df = one_hot_key.selectExpr("key AS id")
    table_stats_df = quality.audit_ids(RawBundle(df, df, df)).selectExpr(
        "inline(tables)"
    )
    assert get_id_partition_counts(get_query_plan(table_stats_df)) == {100}
    assert [row[1:] for row in as_tuples(table_stats_df)] == [
        (30_000, 1, 9_999, False)
    ] * 3
