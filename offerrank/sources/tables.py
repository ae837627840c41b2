"""Readers for the input tables at ``<data_dir>/<name>.parquet``, each a single file or a directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from offerrank.schema import (
    IS_LABELLED,
    TABLE_TYPES,
    SUBMISSION_TEMPLATE,
    TEST,
    TRAIN,
    to_ddl,
    require_exact_columns,
)
from offerrank.sources.files import require_path


@dataclass(frozen=True)
class RawBundle:
    """The three raw tables of a training run."""

    train: DataFrame
    test: DataFrame
    template: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        return {TRAIN: self.train, TEST: self.test, SUBMISSION_TEMPLATE: self.template}

    def require_contract(self) -> None:
        """Raise unless the training and scoring tables have the expected columns in the expected order."""
        require_exact_columns(self.train.columns, list(TABLE_TYPES[TRAIN]), TRAIN)
        require_exact_columns(self.test.columns, list(TABLE_TYPES[TEST]), TEST)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its stored schema, so a missing column causes an error instead of being filled with nulls."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_bundle(spark: SparkSession, data_dir: str) -> RawBundle:
    return RawBundle(
        *(
            read_table(spark, data_dir, name)
            for name in (TRAIN, TEST, SUBMISSION_TEMPLATE)
        )
    )


def read_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training rows whose response is 0 or 1."""
    return read_table(spark, data_dir, TRAIN).filter(IS_LABELLED)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a file stream with its declared schema."""
    require_path(spark, f"{data_dir}/{name}.parquet", f"The table {name}")
    reader = spark.readStream.schema(to_ddl(TABLE_TYPES[name]))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A literal streaming source path must be a directory; a glob pattern also matches a single file.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
