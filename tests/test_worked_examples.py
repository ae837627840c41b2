"""Test profile, audience, drift and streaming metrics against hand-calculated values on a tiny dataset."""

import math
from datetime import date, timedelta

import pytest

from offerrank.plans import campaign, monitoring
from offerrank.schema import AUDIENCES, RESPONSES, SCORE, SCORED, TEST, TRAIN
from offerrank.streaming import outcomes
from tests.odd_tables import (
    MIDNIGHT,
    DEFAULT_CUSTOMER,
    add_table_file,
    write_empty_tables,
)
from tests.support import assert_same_rows


def customers(*overrides):
    return [
        {"id": customer_id} | DEFAULT_CUSTOMER | override
        for customer_id, override in enumerate(overrides, 1)
    ]


@pytest.fixture(scope="module")
def tiny_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("tiny")
    write_empty_tables(data_dir)
    train_rows = [
        ("Female", 20, 1),
        ("Female", 40, 0),
        ("Male", 50, 0),
        ("Male", 70, 0),
    ]
    add_table_file(
        data_dir,
        TRAIN,
        customers(
            *(dict(zip(("gender", "age", "response"), row)) for row in train_rows)
        ),
    )
    add_table_file(data_dir, TEST, customers({"gender": "Female"}, {}, {}, {}))
    # Ten customers, one per decile; odd ids are female.
    scored_rows = (
        {SCORE: 1 - customer_id / 10, "gender": ["Male", "Female"][customer_id % 2]}
        for customer_id in range(1, 11)
    )
    add_table_file(data_dir, SCORED, customers(*scored_rows))
    filters = {
        "default": {},
        "women": {"genders": ["Female"], "deciles": [1, 2, 5]},
        "nobody": {"genders": []},
    }
    add_table_file(
        data_dir,
        AUDIENCES,
        [
            {"audience_name": f"own {name}"} | criteria
            for name, criteria in filters.items()
        ],
    )
    # Customer 1's negative response is corrected a week later. Customer 99 was never scored.
    responses = [(1, 0, 0), (1, 7, 1), (2, 1, 0), (2, 1, 0), (99, 1, 1)]
    events = [
        {
            "id": customer_id,
            "received_at": MIDNIGHT + timedelta(days),
            "response": response,
        }
        for customer_id, days, response in responses
    ]
    add_table_file(
        data_dir, RESPONSES, [row | {"contacted_at": MIDNIGHT} for row in events]
    )
    return str(data_dir)


def test_audience_kpis(spark, tiny_dir):
    expected = [
        ("own default", 3, 0.8, 1.0),
        ("own women", 2, 0.7, 0.5),
        ("own nobody", 0, 0.0, 0.0),
    ]
    assert_same_rows(
        campaign.audience_kpis(spark, tiny_dir).filter("audience_name LIKE 'own %'"),
        expected,
    )


def test_gender_feature_drift(spark, tiny_dir):
    drift_df = (
        monitoring.feature_drift(spark, tiny_dir)
        .filter("feature = 'gender'")
        .drop("feature")
    )
    psi = (0.25 - 0.5) * math.log(0.25 / 0.5) + (0.75 - 0.5) * math.log(0.75 / 0.5)
    assert_same_rows(drift_df, [("Female", 0.5, 0.25, psi), ("Male", 0.5, 0.75, psi)])


def test_daily_response_uses_latest_response_per_customer(spark, tiny_dir):
    contact_date = date(2025, 6, 1)
    expected = [
        (contact_date, 1, 1, 1, 1.0),
        (contact_date, 2, 1, 0, 0.0),
        (contact_date, 0, 1, 1, 1.0),
    ]
    assert_same_rows(outcomes.stream_daily_response(spark, tiny_dir), expected)
