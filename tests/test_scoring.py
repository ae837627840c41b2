"""Tests for the persisted scorer, the submission output and the end-to-end pipeline."""

import json
import re
from dataclasses import replace

import pytest
from offerrank.errors import OutputValidationError
from offerrank.operators.quality import require_valid_campaign_list
from offerrank.schema import SCORE
from offerrank.session import create_local_dataframe
from offerrank.sources.csv_files import with_source_column_names, write_csv
from offerrank.sources.tables import read_table
from tests import brute_force


def assert_is_campaign_list(pdf):
    sorted_pdf = pdf.sort_values(
        [SCORE, "id", "propensity_decile"], ascending=[False, True, True]
    )
    assert (
        list(sorted_pdf.propensity_decile) == brute_force.deciles(len(pdf))
        and pdf[SCORE].between(0, 1).all()
    )


@pytest.mark.parametrize(
    ("row", "expected_rows"),
    [((0.5, 1), 2), ((1.5, 1), 1), ((None, 1), 1), ((0.5, 11), 1)],
)
def test_invalid_campaign_list_fails_validation(spark, row, expected_rows):
    with pytest.raises(OutputValidationError):
        require_valid_campaign_list(
            create_local_dataframe(
                spark, [row], f"{SCORE} double, propensity_decile int"
            ),
            expected_rows,
        )
