"""Shared test helpers for building small DataFrames, querying DuckDB and comparing rows."""

import csv
import io
import math
import os
import tempfile
import time
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from offerrank.operators.classifiers import LOGISTIC, TrainingData, Model
from offerrank.session import get_session, create_local_dataframe
from offerrank.sources.scratch import LOCAL_CHECKPOINT_ENV_VAR

Rows = DataFrame | pa.Table | Sequence[tuple]


class ConcurrencyTrackingLogistic:
    """A deliberately slow logistic regression candidate that records the number of concurrent fits as each starts."""

    name = LOGISTIC.name

    def __init__(self) -> None:
        self.running, self.at_once = 0, []

    def fit(self, training_data: TrainingData) -> Model:
        self.running += 1
        self.at_once.append(self.running)
        time.sleep(1)
        model = LOGISTIC.fit(training_data)
        self.running -= 1
        return model


def start_test_session() -> SparkSession:
    os.environ.setdefault(
        LOCAL_CHECKPOINT_ENV_VAR, str(Path(tempfile.gettempdir()) / "offerrank-tests")
    )
    spark = get_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages",
        },
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def get_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def create_partitioned_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str, partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from the rows with the given number of partitions."""
    return create_local_dataframe(spark, rows, schema).repartition(partitions)


def get_query_plan(rows: DataFrame, mode: str = "formatted") -> str:
    with redirect_stdout(io.StringIO()) as output:
        rows.explain(mode)
    return output.getvalue()


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is populated on exit with the physical plan of every query executed in the block."""

    def list_executions() -> list:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return (
            spark._jsparkSession.sharedState().statusStore().executionsList().reverse()
        )

    spark.range(1).count()
    baseline_execution_id = list_executions().head().executionId()
    plans = []
    yield plans
    newest_first = list_executions().iterator()
    while (execution := newest_first.next()).executionId() > baseline_execution_id:
        plans.append(execution.physicalPlanDescription().partition("\n\n")[0])


def as_pandas(rows: DataFrame) -> pd.DataFrame:
    return rows.toArrow().to_pandas()


def read_csv_export(export_dir: str | Path) -> list[dict[str, str]]:
    """Read a directory of CSV part files in file order, using a parser independent of Spark's."""
    rows = []
    for path in sorted(Path(export_dir).rglob("part-*.csv")):
        with path.open(newline="", encoding="utf-8") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


def as_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def run_sql(data_dir: str, sql: str, **extra_tables: pa.Table) -> pa.Table:
    """Run DuckDB SQL over the tables in ``data_dir`` and any named ``extra_tables``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        for name, table in extra_tables.items():
            connection.register(name, table)
        return connection.sql(sql).to_arrow_table()


def _sort_key(row: tuple, is_float: list[bool]) -> tuple:
    """Sort by non-float columns first so that floating-point error cannot reorder rows."""
    exact_keys = [
        repr(value) if not hasattr(value, "timestamp") else str(value.timestamp())
        for value in row
    ]
    float_keys = [
        f"{value + 0.0:.8g}" if isinstance(value, float) else "" for value in row
    ]
    return [
        key
        for key, is_float_column in zip(exact_keys, is_float, strict=True)
        if not is_float_column
    ], float_keys


def _values_match(found: object, expected: object) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return (
            math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-12)
            or math.isnan(found)
            and math.isnan(expected)
        )
    return found == expected


def assert_same_rows(found: Rows, expected: Rows) -> None:
    """Assert that two multisets of rows are equal, ignoring order and small floating-point differences."""
    found, expected = (
        rows if isinstance(rows, Sequence) else as_tuples(rows)
        for rows in (found, expected)
    )
    assert len(found) == len(expected)
    is_float = [
        any(isinstance(value, float) for value in column)
        for column in zip(*found, *expected, strict=True)
    ]
    found, expected = (
        sorted(rows, key=lambda row: _sort_key(row, is_float))
        for rows in (found, expected)
    )
    for found_row, expected_row in zip(found, expected, strict=True):
        assert all(
            map(_values_match, found_row, expected_row)
        ), f"found {found_row}, expected {expected_row}"


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    expected = run_sql(data_dir, sql)
    assert result_df.columns == expected.column_names
    assert_same_rows(result_df, expected)
