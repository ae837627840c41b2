"""Read scores for reporting, from the logged tables in a data directory or from a run's published output."""

from pyspark.sql import DataFrame, SparkSession

from offerrank.errors import MissingInputError
from offerrank.schema import (
    HAS_VALID_SCORE,
    HOLDOUT_SCORES,
    IS_LABELLED,
    SCORED,
    TABLE_TYPES,
)
from offerrank.sources.files import exists
from offerrank.sources.reports import (
    RANKED_CUSTOMERS,
    VALIDATION_SCORES,
    ReportSpec,
    ReportStore,
)
from offerrank.sources.scratch import materialize
from offerrank.sources.tables import read_table


def read_holdout_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the holdout rows that can be evaluated: those with a label of 0 or 1 and a score in [0, 1]."""
    return _read_table_or_report(
        spark, input_dir, HOLDOUT_SCORES, VALIDATION_SCORES
    ).filter(f"{IS_LABELLED} AND {HAS_VALID_SCORE}")


def read_scored_customers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the campaign customers that can be ranked: those with a score in [0, 1]."""
    return _read_table_or_report(spark, input_dir, SCORED, RANKED_CUSTOMERS).filter(
        HAS_VALID_SCORE
    )


def read_published_report(
    reports: ReportStore, table_name: str, report: ReportSpec
) -> DataFrame:
    """Read a published report with the columns of ``table_name``, materialized so the CSV is parsed only once."""
    return materialize(reports.read(report).select(*TABLE_TYPES[table_name]))


def _read_table_or_report(
    spark: SparkSession, input_dir: str, table_name: str, report: ReportSpec
) -> DataFrame:
    reports = ReportStore(spark, input_dir)
    if exists(spark, f"{input_dir}/{table_name}.parquet"):
        return read_table(spark, input_dir, table_name)
    if exists(spark, reports.path(report)):
        return read_published_report(reports, table_name, report)
    raise MissingInputError(
        f"{input_dir} has neither {table_name}.parquet nor a run's {report.place}"
    )
