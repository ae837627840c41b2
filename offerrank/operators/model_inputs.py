"""The fitted pipeline that transforms raw customer rows into the 21 numeric inputs shared by all models."""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerrank.errors import ColumnContractError
from offerrank.operators.encoding import TargetEncoder, encoded_name
from offerrank.operators.features import (
    PROFILE_COLUMNS,
    FeatureBuilder,
    normalize_codes_and_premium,
    with_profile_columns,
)
from offerrank.operators.preprocessing import CategoryCoder, NumericScaler
from offerrank.schema import CODE_COLUMNS, ID, LABEL
from offerrank.session import run_concurrently

# The model inputs, in feature vector order.
BASE_NUMERIC_INPUTS = (
    "age",
    "driving_license",
    "previously_insured",
    "annual_premium",
    "vintage",
    "vehicle_age_encoded",
    "vehicle_damage_flag",
    "not_previously_insured_flag",
    "high_premium_flag",
)
ENCODED_INPUTS = tuple(encoded_name(column) for column in CODE_COLUMNS)
NUMERIC_INPUTS = BASE_NUMERIC_INPUTS + ENCODED_INPUTS
CATEGORICAL_INPUTS = (
    "gender",
    *CODE_COLUMNS,
    "vehicle_age",
    "vehicle_damage",
    *PROFILE_COLUMNS,
)
MODEL_INPUTS = NUMERIC_INPUTS + CATEGORICAL_INPUTS


def require_no_leaking_inputs(inputs: Iterable[str] = MODEL_INPUTS) -> None:
    """Raise if the id or the label is among the model inputs."""
    leaking_columns = sorted({ID, LABEL}.intersection(inputs))
    if leaking_columns:
        raise ColumnContractError(f"{leaking_columns} must not be model inputs")


def select_inputs(customers: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Select ``passthrough_cols``, then the model inputs present in ``customers``, in feature vector order."""
    return customers.select(
        *passthrough_cols, *(name for name in MODEL_INPUTS if name in customers.columns)
    )


def _with_codegen_barrier(df: DataFrame) -> DataFrame:
    """Exclude this projection from whole-stage codegen without changing the data.

    When fused, the steps from raw row to score form one JVM method that exceeds the JIT's 8,000-byte limit and runs
    several times slower. Spark does not fuse a projection containing a higher-order function, so this adds a no-op one.
    """
    name = MODEL_INPUTS[0]
    return df.withColumn(name, F.expr(f"transform(array({name}), value -> value)[0]"))


@dataclass(frozen=True)
class FeatureStages:
    """The fitted feature engineering stages, which add human-readable derived columns and target encodings."""

    builder: FeatureBuilder
    encoder: TargetEncoder

    @classmethod
    def fit(cls, train_df: DataFrame) -> "FeatureStages":
        builder, encoder = run_concurrently(
            train_df.sparkSession,
            lambda: FeatureBuilder().fit(train_df),
            lambda: TargetEncoder().fit(normalize_codes_and_premium(train_df)),
        )
        return cls(builder, encoder)

    def transform(self, customers: DataFrame) -> DataFrame:
        """Transform rows that were not used for fitting."""
        return self.encoder.transform(self.builder.transform(customers))

    def transform_out_of_fold(self, customers: DataFrame) -> DataFrame:
        """Transform training rows out of fold to avoid target leakage. Rows with a null fold are treated as unseen."""
        return self.encoder.transform_out_of_fold(self.builder.transform(customers))


@dataclass(frozen=True)
class InputStages:
    """``FeatureStages`` followed by scaling and ordinal encoding. Input columns are overwritten; others pass through."""

    features: FeatureStages
    scaler: NumericScaler
    coder: CategoryCoder

    @classmethod
    def fit(cls, train_df: DataFrame) -> "InputStages":
        """Fit all stages on labelled rows that have a ``fold`` column."""
        require_no_leaking_inputs()

        def fit_numeric() -> tuple[FeatureStages, NumericScaler]:
            features = FeatureStages.fit(train_df)
            return features, NumericScaler(NUMERIC_INPUTS).fit(
                features.transform_out_of_fold(train_df)
            )

        def fit_categorical() -> CategoryCoder:
            return CategoryCoder(CATEGORICAL_INPUTS).fit(
                with_profile_columns(normalize_codes_and_premium(train_df))
            )

        (features, scaler), coder = run_concurrently(
            train_df.sparkSession, fit_numeric, fit_categorical
        )
        return cls(features, scaler, coder)

    @property
    def class_sizes(self) -> dict[int, int]:
        """Row count per class in the data that the stages were just fitted on."""
        return self.features.encoder.class_sizes

    def transform(self, customers: DataFrame) -> DataFrame:
        return self.preprocess(self.features.transform(customers))

    def transform_out_of_fold(self, customers: DataFrame) -> DataFrame:
        return self.preprocess(self.features.transform_out_of_fold(customers))

    def preprocess(self, features_df: DataFrame) -> DataFrame:
        """Impute, scale and encode rows already transformed by ``features``."""
        scaled = _with_codegen_barrier(self.scaler.transform(features_df))
        return _with_codegen_barrier(self.coder.transform(scaled))

    def typical_inputs(self) -> dict[str, float]:
        """Return baseline inputs: the scaled median of each numeric feature and the encoded mode of each categorical."""
        mode_codes = {
            name: float(index.gap_code) for name, index in self.coder.codes.items()
        }
        return dict.fromkeys(self.scaler.features, 0.0) | mode_codes

    def save(self, spark: SparkSession, folder: str) -> None:
        stages = (self.features.builder, self.features.encoder, self.scaler, self.coder)
        run_concurrently(
            spark, *(partial(stage.save, spark, folder) for stage in stages)
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "InputStages":
        stage_classes = (FeatureBuilder, TargetEncoder, NumericScaler, CategoryCoder)
        builder, encoder, scaler, coder = run_concurrently(
            spark,
            *(partial(stage_cls.load, spark, folder) for stage_cls in stage_classes),
        )
        return cls(FeatureStages(builder, encoder), scaler, coder)
