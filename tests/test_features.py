"""Tests for derived columns, target encoding and preprocessing."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from offerrank.errors import ColumnContractError, NotFittedError
from offerrank.functions.bands import BANDS
from offerrank.operators.encoding import TargetEncoder
from offerrank.operators.features import FeatureBuilder
from offerrank.operators.model_inputs import (
    ENCODED_INPUTS,
    MODEL_INPUTS,
    require_no_leaking_inputs,
    select_inputs,
)
from offerrank.operators.preprocessing import CategoryCoder, NumericScaler
from offerrank.schema import ATTRIBUTE_COLUMNS, CODE_COLUMNS, CUSTOMER_TYPES, to_ddl
from offerrank.session import create_local_dataframe
from offerrank.sources.tables import read_table
from tests.odd_tables import DEFAULT_CUSTOMER
from tests.support import as_tuples, assert_same_rows, create_partitioned_df

FITTED_BUILDER = FeatureBuilder(high_premium_threshold=3.25, fitted=True)


def create_customers_df(spark, column, values):
    rows = [
        (customer_id, *(DEFAULT_CUSTOMER | {column: value}).values())
        for customer_id, value in enumerate(values)
    ]
    return create_local_dataframe(spark, rows, to_ddl(CUSTOMER_TYPES))


@pytest.mark.parametrize(
    ("column", "derived", "cases"),
    [
        (
            "region_code",
            "region_code",
            {28.0: "28", 0.5: "0", 1.5: "2", 2.5: "2", -0.2: "0", math.inf: None},
        ),
        (
            "age",
            "age_group",
            {
                0: "nan",
                17: "18-25",
                25: "18-25",
                26: "26-35",
                65: "56-65",
                66: "66+",
                None: "nan",
            },
        ),
        (
            "annual_premium",
            "premium_band",
            {2e4: "Low", 20_000.01: "Core", 75e3: "High", 75_000.01: "Premium"},
        ),
        (
            "annual_premium",
            "premium_band",
            {-1.0: "Low", math.nan: "nan", math.inf: "nan"},
        ),
        (
            "vintage",
            "vintage_band",
            {60: "0-60d", 61: "61-120d", 240: "181-240d", 241: "241d+"},
        ),
        (
            "vehicle_age",
            "vehicle_age_encoded",
            {"< 1 Year": 0, "> 2 Years": 2, "other": -1, None: -1},
        ),
        ("vehicle_damage", "vehicle_damage_flag", {"Yes": 1, "yes": 0, None: 0}),
        (
            "previously_insured",
            "not_previously_insured_flag",
            {0: 1, 1: 0, 2: -1, None: None},
        ),
        (
            "annual_premium",
            "high_premium_flag",
            {3.0: 0, 3.25: 1, None: 0, math.nan: 0},
        ),
        (
            "age",
            "cross_sell_opportunity_segment",
            {29: "High", 30: "Priority", 60: "Priority", 61: "High"},
        ),
        (
            "vehicle_damage",
            "customer_risk_segment",
            {None: "Uninsured Multi-Year Vehicle"},
        ),
    ],
)
def test_derived_columns_at_boundary_values(spark, column, derived, cases):
    features_df = FITTED_BUILDER.transform(create_customers_df(spark, column, cases))
    assert [value for (value,) in as_tuples(features_df.select(derived))] == list(
        cases.values()
    )


def test_report_bands_have_no_unknown_band(spark):
    bands_df = create_customers_df(spark, "age", [0, None]).select(
        BANDS["age_group"].report_label()
    )
    assert as_tuples(bands_df) == [("18-25",), ("66+",)]


@pytest.mark.parametrize(
    "stage",
    [
        FeatureBuilder(),
        TargetEncoder(),
        NumericScaler(("age",)),
        CategoryCoder(("gender",)),
    ],
)
def test_transform_raises_when_not_fitted(spark, stage):
    with pytest.raises(NotFittedError):
        stage.transform(create_customers_df(spark, "age", [30]))


def test_model_inputs_exclude_id_and_label(spark):
    assert len(set(MODEL_INPUTS)) == 21
    assert set(select_inputs(create_customers_df(spark, "age", [30])).columns) == set(
        ATTRIBUTE_COLUMNS
    )
    with pytest.raises(ColumnContractError, match="response"):
        require_no_leaking_inputs(["age", "response"])


def test_target_encoder_smooths_rates_and_uses_prior_for_unseen_categories(spark):
    train_df = create_partitioned_df(
        spark, [("a", 1), ("a", 1), ("a", 0), ("b", 0)], "code string, response bigint"
    )
    test_df = create_local_dataframe(
        spark, [("a",), ("b",), ("c",), (None,)], "code string"
    )
    encoded_df = TargetEncoder(("code",)).fit(train_df).transform(test_df)
    assert_same_rows(
        encoded_df, [("a", 12 / 23), ("b", 10 / 21), ("c", 0.5), (None, 0.5)]
    )


def test_unsmoothed_out_of_fold_encoding_uses_prior_for_single_fold_category(spark):
    rows = [("a", 1, 0), ("a", 0, 1), ("b", 0, 0), (None, 0, 1)]
    train_df = create_partitioned_df(
        spark, rows, "code string, response bigint, fold bigint"
    )
    encoded_df = (
        TargetEncoder(("code",), smoothing=0)
        .fit(train_df)
        .transform_out_of_fold(train_df)
    )
    assert_same_rows(
        encoded_df,
        [("a", 1, 0, 0.0), ("a", 0, 1, 1.0), ("b", 0, 0, 0.25), (None, 0, 1, 0.25)],
    )


def assert_out_of_fold_encoding(pdf):
    """Check encodings against a per-fold refit. Rows without a fold are encoded from all rows that have one."""
    train_pdf = pdf[pdf.fold.notna()]
    prior = train_pdf.response.mean()
    for fold, fold_pdf in pdf.groupby("fold", dropna=False):
        for code_col, encoded_col in zip(CODE_COLUMNS, ENCODED_INPUTS, strict=True):
            out_of_fold_labels = (
                train_pdf[train_pdf.fold != fold].groupby(code_col).response
            )
            rates = (out_of_fold_labels.sum() + 20 * prior) / (
                out_of_fold_labels.count() + 20
            )
            np.testing.assert_allclose(
                fold_pdf[encoded_col], fold_pdf[code_col].map(rates).fillna(prior)
            )


def test_scaler_computes_quartiles_after_median_imputation(spark):
    rng = np.random.default_rng(2)
    columns = {
        f"gaps_{n}": np.where(rng.random(102) < n / 10, np.nan, rng.normal(size=102))
        for n in range(10)
    }
    columns |= {"rare_flag": np.arange(102) // 100, "absent": np.full(102, np.nan)}
    schema = to_ddl(dict.fromkeys(columns, "double"))
    scaler = NumericScaler(tuple(columns)).fit(
        create_partitioned_df(spark, np.column_stack(list(columns.values())), schema)
    )
    for scaling, values in zip(scaler.scalings, columns.values(), strict=True):
        median = 0 if np.isnan(values).all() else np.nanmedian(values)
        q1, q3 = np.quantile(np.nan_to_num(values, nan=median), [0.25, 0.75])
        actual = (
            scaling.filled_rows,
            scaling.median,
            scaling.q1,
            scaling.q3,
            scaling.divisor,
        )
        assert actual == pytest.approx(
            (np.isnan(values).sum(), median, q1, q3, q3 - q1 or 1)
        )


@pytest.mark.parametrize("large", [False, True])
def test_common_and_rare_categories_are_encoded_in_lexicographic_order(
    spark, large, request
):
    if large:
        request.getfixturevalue("nothing_is_small")
    levels = sorted(["", *map(str, range(100))])
    coder = CategoryCoder(("code",)).fit(
        create_partitioned_df(
            spark, [(level,) for level in [*levels, "7", "8"]], "code string"
        )
    )
    test_df = create_partitioned_df(
        spark, [(level,) for level in [*levels, None, "unseen"]], "code string"
    )
    expected = [(level, float(code)) for code, level in enumerate(levels)]
    expected += [(None, float(levels.index("7"))), ("unseen", -1.0)]
    assert_same_rows(
        coder.transform(test_df.select(F.col("code").alias("given"), "code")), expected
    )
