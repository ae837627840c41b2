"""Lossless CSV exports, and validating readers for raw source files."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerrank.errors import ColumnContractError
from offerrank.schema import (
    CUSTOMER_TYPES,
    SOURCE_COLUMN_NAMES,
    TABLE_TYPES,
    SUBMISSION_TEMPLATE,
    TEST,
    TRAIN,
)
from offerrank.session import run_concurrently
from offerrank.sources.csv_records import CsvRecords
from offerrank.sources.files import (
    exists,
    safe_overwrite_writer,
    require_path,
    write_text,
)
from offerrank.sources.scratch import materialize
from offerrank.sources.tables import RawBundle

RAW_FILES = {
    TRAIN: "train.csv",
    TEST: "test.csv",
    SUBMISSION_TEMPLATE: "sample_submission.csv",
}

# RFC 4180: quotes are escaped by doubling, backslashes are literal and whitespace is preserved.
_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_STRICT_READ_OPTIONS = {
    **_CSV_OPTIONS,
    "header": True,
    "multiLine": True,
    "enforceSchema": False,
    "mode": "FAILFAST",
}
# With a null marker that no file contains, only an unquoted empty field is null and "" stays an empty string.
_UNUSED_NULL_MARKER = "\0null\0"
_NULL_TOKENS = ("", "nan", "na", "n/a", "null")


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write a directory of CSV files with headers, overwriting the previous export."""
    safe_overwrite_writer(df, path).save(
        format="csv",
        partitionBy=list(partition_by) or None,
        header=True,
        **_CSV_OPTIONS,
    )


def write_csv_per_group(df: DataFrame, path: str, groups_df: DataFrame) -> None:
    """Write a partition for each value in the single-column ``groups_df``. Empty groups get a header-only file."""
    spark, (partition_column,) = df.sparkSession, groups_df.columns
    write_csv(df, path, partition_by=[partition_column])
    header = ",".join(name for name in df.columns if name != partition_column)
    catalog_utils = (
        spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils
    )
    for (value,) in groups_df.distinct().toLocalIterator():
        if not exists(
            spark,
            partition_dir := f"{path}/{catalog_utils.getPartitionPathString(partition_column, value)}",
        ):
            write_text(spark, f"{partition_dir}/part-00000.csv", f"{header}\n")


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a ``write_csv`` export losslessly. Files are not split, but each holds only one write task's output."""
    return (
        spark.read.schema(schema)
        .options(nullValue=_UNUSED_NULL_MARKER, **_STRICT_READ_OPTIONS)
        .csv(path)
    )


def with_source_column_names(df: DataFrame) -> DataFrame:
    """Rename the raw columns to their header names in the source files."""
    return df.toDF(*(SOURCE_COLUMN_NAMES.get(name, name) for name in df.columns))


def read_raw_bundle(spark: SparkSession, raw_dir: str) -> RawBundle:
    """Read ``train.csv``, ``test.csv`` and ``sample_submission.csv``, each a file or a directory of files."""
    return RawBundle(
        *read_raw_tables(
            spark,
            {name: f"{raw_dir}/{file_name}" for name, file_name in RAW_FILES.items()},
        )
    )


def read_raw_tables(spark: SparkSession, paths: dict[str, str]) -> list[DataFrame]:
    """Read source CSV data from ``paths``, keyed by table name, and apply each table's schema.

    Each dataset is parsed once and staged as a columnar copy for all later passes. Every file's header is validated,
    so a mismatch fails the job here. Empty strings and NaN become null.
    """
    for name, path in paths.items():
        require_path(spark, path, f"The raw data of {name}")
    return run_concurrently(
        spark,
        *(partial(_stage_raw_table, spark, name, path) for name, path in paths.items()),
    )


def read_customer_file(spark: SparkSession, path: str) -> DataFrame:
    """Read customers to be scored, matching columns by name in any order or case. Extra columns are kept as strings."""
    require_path(spark, path, "The customer file")
    records = CsvRecords.read(spark, path)
    names = [name.lower() for name in records.header]
    if not set(names) >= set(CUSTOMER_TYPES) or len(set(names)) < len(names):
        raise ColumnContractError(
            f"The header of {path} must name {list(CUSTOMER_TYPES)}, and no column twice"
        )
    required_columns = [
        _cast_to_declared_type(names.index(column), column, data_type)
        for column, data_type in CUSTOMER_TYPES.items()
    ]
    extra_fields = [
        (index, name or "unnamed")
        for index, name in enumerate(records.header)
        if names[index] not in CUSTOMER_TYPES
    ]
    return materialize(
        records.rows.select(
            *required_columns,
            *(
                _cast_to_declared_type(index, name, "string")
                for index, name in extra_fields
            ),
        )
    )


def _stage_raw_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    expected_header = [SOURCE_COLUMN_NAMES[column] for column in TABLE_TYPES[name]]
    records = CsvRecords.read(spark, path)
    if records.header != expected_header:
        raise ColumnContractError(
            f"Every file of {path} must have the header {expected_header}, not {records.header}"
        )
    columns = (
        _cast_to_declared_type(index, *column_spec)
        for index, column_spec in enumerate(TABLE_TYPES[name].items())
    )
    return materialize(records.rows.select(*columns))


def _cast_to_declared_type(index: int, column: str, data_type: str) -> Column:
    """Cast a raw field to its declared type. A numeric field that is neither a number nor a null token fails the read.

    Export tools represent nulls in several ways, and write integers as 35.0 when their column contains a null.
    """
    field_sql = f"fields[{index}]"
    if data_type == "string":
        return F.expr(f"nullif({field_sql}, '')").alias(column)
    integer_sql = f"IF(endswith({field_sql}, '.0'), left({field_sql}, length({field_sql}) - 2), {field_sql})"
    error_sql = f"raise_error(concat('{SOURCE_COLUMN_NAMES[column]} must be a {data_type}, not: ', {field_sql}))"
    cast_sql = f"coalesce(try_cast({integer_sql if data_type == 'bigint' else field_sql} AS {data_type}), {error_sql})"
    return F.expr(
        f"IF(lower({field_sql}) NOT IN {_NULL_TOKENS}, {cast_sql}, NULL)"
    ).alias(column)
