"""Derive codes, bands, flags and segments from raw customer rows."""

from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerrank.errors import NotFittedError
from offerrank.functions.bands import BANDS, band_columns
from offerrank.functions.segments import DAMAGED, segment_columns
from offerrank.functions.values import (
    format_category_code,
    finite_or_null,
    sql_double,
    sql_text,
)
from offerrank.operators.quantiles import column_quantiles
from offerrank.schema import (
    ATTRIBUTE_COLUMNS,
    CODE_COLUMNS,
    OPPORTUNITY_SEGMENT,
    PREMIUM,
    RISK_SEGMENT,
    require_columns,
)
from offerrank.sources.files import read_json, write_json

# Vehicle ages from newest to oldest; the index is the encoded value.
VEHICLE_AGES = ("< 1 Year", "1-2 Year", "> 2 Years")

PROFILE_COLUMNS = (*BANDS, RISK_SEGMENT, OPPORTUNITY_SEGMENT)


def with_profile_columns(customers: DataFrame) -> DataFrame:
    """Add the three band and two segment columns of the customer profile. No fitting is required."""
    return customers.withColumns({**band_columns(), **segment_columns()})


def normalize_codes_and_premium(customers: DataFrame) -> DataFrame:
    """Format both code columns as strings and replace non-finite premiums with null."""
    return customers.withColumns(
        {
            PREMIUM: finite_or_null(PREMIUM),
            **{name: format_category_code(name) for name in CODE_COLUMNS},
        }
    )


@dataclass(frozen=True)
class FeatureBuilder:
    """Adds the derived feature columns. The only fitted parameter is the high-premium threshold."""

    high_premium_quantile: float = 0.75
    high_premium_threshold: float | None = None
    fitted: bool = False

    def fit(self, customers: DataFrame) -> "FeatureBuilder":
        (threshold,) = column_quantiles(
            customers, PREMIUM, [self.high_premium_quantile]
        )
        return replace(self, high_premium_threshold=threshold, fitted=True)

    def transform(self, customers: DataFrame) -> DataFrame:
        """Apply ``normalize_codes_and_premium`` and append the bands, flags and segments."""
        if not self.fitted:
            raise NotFittedError("Fit the feature builder before deriving features")
        require_columns(customers, ATTRIBUTE_COLUMNS, "The customer table")
        vehicle_age_cases = " ".join(
            f"WHEN {sql_text(age)} THEN {code}L"
            for code, age in enumerate(VEHICLE_AGES)
        )
        flag_exprs = {
            "vehicle_age_encoded": f"CASE vehicle_age {vehicle_age_cases} ELSE -1L END",
            "vehicle_damage_flag": f"IF({DAMAGED}, 1L, 0L)",
            "not_previously_insured_flag": "try_subtract(1L, previously_insured)",
            "high_premium_flag": f"IF({PREMIUM} >= {sql_double(self.high_premium_threshold)}, 1L, 0L)",
        }
        return normalize_codes_and_premium(customers).withColumns(
            {
                **band_columns(),
                **{name: F.expr(expr) for name, expr in flag_exprs.items()},
                **segment_columns(),
            }
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        write_json(spark, f"{folder}/feature_builder.json", asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "FeatureBuilder":
        return cls(**read_json(spark, f"{folder}/feature_builder.json"))
