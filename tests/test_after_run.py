"""Tests for post-run steps: call lists, diagnostics, score reports, calibration and retraining."""

import json
import shutil
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from offerrank.plans import monitoring, retraining
from offerrank.schema import RESPONSES, SCORE, SCORED
from offerrank.sources import reports
from tests import brute_force
from tests.odd_tables import MIDNIGHT, add_table_file, write_empty_tables
from tests.support import as_pandas, as_tuples, assert_same_rows


@pytest.fixture
def whole_run(whole_run, tmp_path):
    """Copy the run's output directory, since these tests write to it."""
    return shutil.copytree(whole_run[0], tmp_path / "run"), whole_run[1]


def snapshot_files(directory):
    return {
        file: file.read_bytes()
        for file in directory.rglob("*")
        if file.is_file() and "call_lists" not in str(file)
    }


def test_calibration_pools_adjacent_violators_and_interpolates_unlabelled_scores(
    spark, tmp_path
):
    write_empty_tables(tmp_path)
    scores = {1: 0.1, 2: 0.2, 3: 0.3, 4: 0.4, 5: 0.15, 6: 0.0, 7: 0.9, 8: 1.5, 9: None}
    add_table_file(
        tmp_path,
        SCORED,
        [
            {"id": customer_id, SCORE: score}
            for customer_id, score in [*scores.items(), (2, 0.2)]
        ],
    )
    assert {
        row[3] for row in as_tuples(monitoring.calibrate_scores(spark, str(tmp_path)))
    } == {None}
    responses = [
        (1, 0, 1),
        (1, 1, 0),
        (1, 2, None),
        (2, 0, 0),
        (2, 0, 1),
        (3, 0, 0),
        (3, 0, 0),
        (4, 0, 1),
        (8, 0, 0),
        (0, 0, 1),
    ]
    response_rows = [
        {
            "id": customer_id,
            "received_at": MIDNIGHT + timedelta(days),
            "response": response,
        }
        for customer_id, days, response in responses
    ]
    add_table_file(tmp_path, RESPONSES, response_rows)
    expected = [
        (1, 0, 0.0),
        (2, 1, 0.5),
        (3, 0, 0.5),
        (4, 1, 1.0),
        (5, None, 0.25),
        (6, None, 0.0),
        (7, None, 1.0),
    ]
    assert_same_rows(
        monitoring.calibrate_scores(spark, str(tmp_path)).drop(SCORE), expected
    )


def test_calibration_matches_brute_force_isotonic_regression(spark, odd_dir):
    calibrated = as_pandas(monitoring.calibrate_scores(spark, odd_dir))
    response_stats = calibrated.dropna().groupby(SCORE).response.agg(["sum", "count"])
    fitted = brute_force.isotonic_fit(
        response_stats["sum"].to_numpy(), response_stats["count"].to_numpy()
    )
    assert calibrated.id.is_unique
    np.testing.assert_allclose(
        calibrated.calibrated_probability,
        np.interp(calibrated[SCORE], response_stats.index, fitted),
        atol=1e-12,
    )
