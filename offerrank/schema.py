"""Column names and types of the input tables, and schema validation helpers."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from offerrank.errors import ColumnContractError

ID = "id"
LABEL = "response"
PREMIUM = "annual_premium"
SCORE = "propensity_score"
DECILE = "propensity_decile"
RECOMMENDATION = "targeting_recommendation"
RISK_SEGMENT = "customer_risk_segment"
OPPORTUNITY_SEGMENT = "cross_sell_opportunity_segment"
MODEL = "model_name"
SPLIT = "split"
FOLD = "fold"

SEED = 42

TRAIN = "train_customers"
TEST = "test_customers"
SUBMISSION_TEMPLATE = "sample_submission"
UPLOADS = "customer_uploads"
HOLDOUT_SCORES = "holdout_scores"
SCORED = "scored_customers"
RESPONSES = "campaign_responses"
AUDIENCES = "audience_filters"

CUSTOMER_TYPES = {
    "id": "bigint",
    "gender": "string",
    "age": "bigint",
    "driving_license": "bigint",
    "region_code": "double",
    "previously_insured": "bigint",
    "vehicle_age": "string",
    "vehicle_damage": "string",
    "annual_premium": "double",
    "policy_sales_channel": "double",
    "vintage": "bigint",
}

CUSTOMER_COLUMNS = tuple(CUSTOMER_TYPES)
ATTRIBUTE_COLUMNS = CUSTOMER_COLUMNS[1:]
CODE_COLUMNS = ("region_code", "policy_sales_channel")
TEXT_COLUMNS = ("gender", "vehicle_age", "vehicle_damage")

TABLE_TYPES = {
    TRAIN: CUSTOMER_TYPES | {LABEL: "bigint"},
    TEST: CUSTOMER_TYPES,
    SUBMISSION_TEMPLATE: {ID: "bigint", LABEL: "double"},
    UPLOADS: {
        "upload_id": "bigint",
        "uploaded_at": "timestamp_ltz",
        "file_name": "string",
        "content": "string",
    },
    HOLDOUT_SCORES: {ID: "bigint", MODEL: "string", LABEL: "bigint", SCORE: "double"},
    SCORED: CUSTOMER_TYPES | {SCORE: "double"},
    RESPONSES: {
        ID: "bigint",
        "contacted_at": "timestamp_ltz",
        "received_at": "timestamp_ltz",
        LABEL: "bigint",
    },
    AUDIENCES: {
        "audience_name": "string",
        "genders": "array<string>",
        "vehicle_damages": "array<string>",
        "deciles": "array<bigint>",
        "age_groups": "array<string>",
    },
}

# Maps each column to its header name in the source CSV files.
SOURCE_COLUMN_NAMES = {
    "id": "id",
    "gender": "Gender",
    "age": "Age",
    "driving_license": "Driving_License",
    "region_code": "Region_Code",
    "previously_insured": "Previously_Insured",
    "vehicle_age": "Vehicle_Age",
    "vehicle_damage": "Vehicle_Damage",
    "annual_premium": "Annual_Premium",
    "policy_sales_channel": "Policy_Sales_Channel",
    "vintage": "Vintage",
    "response": "Response",
}

IS_LABELLED = f"{LABEL} IN (0, 1)"
# Spark orders NaN above every number, so this also filters out NaN.
HAS_VALID_SCORE = f"{SCORE} >= 0 AND {SCORE} <= 1"


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to types."""
    return ", ".join(f"{name} {data_type}" for name, data_type in column_types.items())


def require_columns(df: DataFrame, columns: Iterable[str], dataset_name: str) -> None:
    """Raise ``ColumnContractError`` unless ``df`` has all of ``columns``, in any order."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise ColumnContractError(
            f"{dataset_name} lacks the required columns {missing}"
        )


def require_exact_columns(
    actual: Sequence[str], expected: Sequence[str], dataset_name: str
) -> None:
    """Raise ``ColumnContractError`` unless ``actual`` matches ``expected`` in both names and order."""
    if list(actual) != list(expected):
        raise ColumnContractError(
            f"{dataset_name} must have the columns {list(expected)} in this order, not {list(actual)}"
        )
