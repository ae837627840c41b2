"""Expressions for cleaning, comparing and hashing raw values."""

import json
from collections.abc import Iterable
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sql_double(value: float | None) -> str:
    """Format a value as a SQL double. A bare ``0.05`` would be parsed as a decimal."""
    return (
        "CAST(NULL AS DOUBLE)"
        if value is None
        else f"CAST('{float(value)!r}' AS DOUBLE)"
    )


def sql_text(value: str) -> str:
    """Quote and escape a value as a SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def typed_literal(value: Any, data_type: str) -> Column:
    """Convert a nested Python value of any size to a single literal of ``data_type``."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def case_when(rules: Iterable[tuple[str, str]], default: str) -> Column:
    """Return the label of the first matching ``(SQL condition, label)`` rule. A null condition does not match."""
    branches = " ".join(
        f"WHEN {condition} THEN {sql_text(label)}" for condition, label in rules
    )
    return F.expr(f"CASE {branches} ELSE {sql_text(default)} END")


def is_finite_sql(col_name: str) -> str:
    """Build a SQL predicate that is true unless the column is null, NaN or infinite."""
    return f"abs(CAST({col_name} AS DOUBLE)) < CAST('Infinity' AS DOUBLE)"


def finite_or_null(col_name: str) -> Column:
    """Replace NaN and infinite values in the column with null."""
    return F.expr(f"IF({is_finite_sql(col_name)}, {col_name}, NULL)")


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    float_cols = [
        name for name, data_type in df.dtypes if data_type in ("double", "float")
    ]
    return df.withColumns(
        {name: F.expr(f"IF(isnan({name}), NULL, {name})") for name in float_cols}
    )


def null_count(col_names: Iterable[str]) -> Column:
    """Count the nulls in each row across the given columns."""
    return F.expr(" + ".join(f"CAST({name} IS NULL AS BIGINT)" for name in col_names))


def format_category_code(col_name: str) -> Column:
    """Format a float category code as a string, rounding half to even: 12.5 becomes '12'. Non-finite values yield null."""
    return F.expr(
        f"""CASE WHEN abs({col_name}) < 9e18 THEN CAST(CAST(rint({col_name}) AS BIGINT) AS STRING)
                 WHEN {is_finite_sql(col_name)} THEN format_string('%.0f', CAST({col_name} AS DOUBLE)) END"""
    )


def content_hash_sql(col_names: Iterable[str], seed: int = 0) -> str:
    """Build SQL for a 64-bit hash of the columns. Null flags are included because Spark's hash functions skip nulls."""
    return f"xxhash64({seed}, {', '.join(f'`{name}` IS NULL, `{name}`' for name in col_names)})"


def row_digest(col_names: Iterable[str]) -> Column:
    """Return a 128-bit hash of the columns, so rows can be compared without shuffling their full contents."""
    col_names = list(col_names)
    return F.expr(
        f"named_struct('high', {content_hash_sql(col_names, 1)}, 'low', {content_hash_sql(col_names, 2)})"
    )


def utc_date(col_name: str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.expr(
        f"date_from_unix_date(CAST(floor(unix_seconds({col_name}) / 86400) AS INT))"
    )


def safe_divide(numerator: str, denominator: str) -> Column:
    """Divide two SQL expressions, returning 0 if the denominator is 0 or either operand is null."""
    return F.expr(f"coalesce(try_divide({numerator}, {denominator}), 0D)")


def equal_width_bin(col_name: str, low: str, high: str, num_bins: int) -> Column:
    """Return the 1-based bin number, or 1 if ``low == high``. Bins are left-closed; the last also includes ``high``."""
    bin_index = f"floor({num_bins} * ({col_name} - {low}) / ({high} - {low}))"
    return F.expr(f"IF({low} = {high}, 1L, 1 + least({num_bins - 1}, {bin_index}))")
