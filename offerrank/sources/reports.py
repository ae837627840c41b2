"""Output paths and schemas of the published reports, and the store that reads and writes them."""

from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerrank.errors import MissingInputError
from offerrank.schema import SCORED, TABLE_TYPES, TRAIN, to_ddl
from offerrank.session import run_concurrently
from offerrank.sources.csv_files import read_csv, write_csv
from offerrank.sources.files import exists, read_json, write_json, write_text

RUN_MANIFEST = "run_manifest.json"


@dataclass(frozen=True, eq=False)
class ReportSpec:
    """A published table's relative path (``place``), column types and ascending SQL sort expressions."""

    place: str
    columns: dict[str, str]
    order: tuple[str, ...] = ()


def _columns_of_type(data_type: str, *names: str) -> dict[str, str]:
    return dict.fromkeys(names, data_type)


_MODEL_TYPES = _columns_of_type("string", "model_name")
_POINT_METRIC_TYPES = _columns_of_type(
    "double", "precision", "recall", "f1", "balanced_accuracy"
)
_HEADLINE_METRIC_TYPES = (
    _columns_of_type("double", "roc_auc", "pr_auc")
    | _POINT_METRIC_TYPES
    | _columns_of_type(
        "double",
        "top_decile_lift",
        "capture_rate_top_10_pct",
        "capture_rate_top_20_pct",
        "capture_rate_top_30_pct",
    )
)
_DECILE_COUNT_TYPES = _MODEL_TYPES | _columns_of_type(
    "bigint", "propensity_decile", "customers", "responders"
)

MODEL_COMPARISON = ReportSpec(
    "reports/model_comparison",
    _MODEL_TYPES
    | _HEADLINE_METRIC_TYPES
    | {"training_seconds": "double", "model_rank": "bigint", "selected": "boolean"},
    ("model_rank",),
)
DECILE_REPORT = ReportSpec(
    "reports/validation_decile_report",
    _DECILE_COUNT_TYPES
    | _columns_of_type(
        "double",
        "avg_score",
        "min_score",
        "max_score",
        "response_rate",
        "lift",
        "capture_rate",
    )
    | _columns_of_type("bigint", "cumulative_customers", "cumulative_responders")
    | _columns_of_type("double", "cumulative_capture_rate", "population_share"),
    ("model_name", "propensity_decile"),
)
THRESHOLD_REPORT = ReportSpec(
    "reports/threshold_sweep",
    _MODEL_TYPES | {"threshold": "double"} | _POINT_METRIC_TYPES,
    ("model_name", "threshold"),
)
CAMPAIGN_REPORT = ReportSpec(
    "reports/campaign_targeting",
    _DECILE_COUNT_TYPES
    | _columns_of_type("double", "response_rate", "lift", "cumulative_capture_rate"),
    ("model_name", "propensity_decile"),
)
FEATURE_IMPORTANCE = ReportSpec(
    "reports/feature_importance",
    {
        "feature": "string",
        "importance_mean": "double",
        "importance_std": "double",
        "importance_rank": "bigint",
    },
    ("importance_rank",),
)
RESPONSE_HIGHLIGHTS = ReportSpec(
    "reports/eda_highlights",
    _columns_of_type("string", "dimension", "segment_value")
    | _columns_of_type("bigint", "customers", "responders")
    | {"response_rate": "double"},
    ("dimension", "response_rate IS NULL", "-response_rate", "segment_value"),
)
RANKED_CUSTOMERS = ReportSpec(
    "predictions/customer_scores",
    TABLE_TYPES[SCORED]
    | _columns_of_type("string", "age_group", "premium_band", "vintage_band")
    | _columns_of_type(
        "string", "customer_risk_segment", "cross_sell_opportunity_segment"
    )
    | {"propensity_decile": "bigint", "targeting_recommendation": "string"},
)
VALIDATION_SCORES = ReportSpec(
    "predictions/validation_scores",
    _MODEL_TYPES
    | TABLE_TYPES[TRAIN]
    | {
        "propensity_score": "double",
        "propensity_decile": "bigint",
        "targeting_recommendation": "string",
    },
)
_CURVE_POINT_TYPES = _MODEL_TYPES | {"point_no": "bigint", "threshold": "double"}
ROC_CURVE = ReportSpec(
    "reports/roc_curve",
    _CURVE_POINT_TYPES | _columns_of_type("double", "fpr", "tpr"),
    ("model_name", "point_no"),
)
PR_CURVE = ReportSpec(
    "reports/pr_curve",
    _CURVE_POINT_TYPES | _columns_of_type("double", "precision", "recall"),
    ("model_name", "point_no"),
)
CALIBRATION_CURVE = ReportSpec(
    "reports/calibration_curve",
    _MODEL_TYPES
    | _columns_of_type("bigint", "bin_no", "customers")
    | _columns_of_type("double", "avg_score", "observed_rate"),
    ("model_name", "bin_no"),
)
BEST_THRESHOLD_CONFUSION = ReportSpec(
    "reports/best_threshold_confusion",
    _MODEL_TYPES
    | {"threshold": "double"}
    | _columns_of_type("bigint", "tn", "fp", "fn", "tp")
    | _POINT_METRIC_TYPES,
    ("model_name",),
)
BEST_MODEL_METRICS = ReportSpec(
    "reports/metrics.json",
    _MODEL_TYPES
    | _HEADLINE_METRIC_TYPES
    | {
        "accuracy": "double",
        "confusion_matrix": "array<array<bigint>>",
        "classification_report": "map<string, struct<precision double, recall double, f1 double, support bigint>>",
        "best_threshold": f"struct<threshold double, {to_ddl(_POINT_METRIC_TYPES)}>",
    },
)


@dataclass(frozen=True)
class ReportStore:
    """Writes reports to ``output_dir``, overwriting previous versions, and reads them back losslessly."""

    spark: SparkSession
    output_dir: str

    def path(self, report: ReportSpec) -> str:
        return f"{self.output_dir}/{report.place}"

    def write(self, report: ReportSpec, df: DataFrame) -> None:
        df = df.select(*report.columns)
        write_csv(
            df.orderBy(*map(F.expr, report.order)) if report.order else df,
            self.path(report),
        )

    def write_all(self, tables: dict[ReportSpec, DataFrame]) -> None:
        run_concurrently(
            self.spark,
            *(partial(self.write, report, df) for report, df in tables.items()),
        )

    def write_metrics(self, document: dict[str, Any]) -> None:
        write_json(self.spark, self.path(BEST_MODEL_METRICS), document)

    def write_document(self, name: str, document: dict[str, Any]) -> None:
        write_json(self.spark, f"{self.output_dir}/reports/{name}.json", document)

    def write_summary(self, name: str, text: str) -> None:
        write_text(self.spark, f"{self.output_dir}/reports/{name}.md", text)

    def require(self, *reports: ReportSpec) -> None:
        """Raise ``MissingInputError`` if any of ``reports`` is missing or the manifest shows an incomplete run."""
        manifest_path = f"{self.output_dir}/{RUN_MANIFEST}"
        if (
            exists(self.spark, manifest_path)
            and read_json(self.spark, manifest_path)["status"] != "complete"
        ):
            raise MissingInputError(
                f"The run in {self.output_dir} did not finish; run it again"
            )
        missing = [
            report.place
            for report in reports
            if not exists(self.spark, self.path(report))
        ]
        if missing:
            raise MissingInputError(
                f"{self.output_dir} lacks the reports {missing}; publish them first"
            )

    def read(self, report: ReportSpec) -> DataFrame:
        self.require(report)
        return read_csv(self.spark, self.path(report), to_ddl(report.columns))

    def read_metrics(self) -> DataFrame:
        """Read the selected model's metrics JSON as a single row with nested columns."""
        self.require(BEST_MODEL_METRICS)
        reader = self.spark.read.schema(to_ddl(BEST_MODEL_METRICS.columns)).options(
            multiLine=True, mode="FAILFAST"
        )
        return reader.json(self.path(BEST_MODEL_METRICS))
