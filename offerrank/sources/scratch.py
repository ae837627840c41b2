"""Intermediate tables in the cluster's shared checkpoint directory, where they survive executor loss."""

import logging
import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession

from offerrank.session import get_task_slots
from offerrank.sources.files import resolve_hadoop_path, safe_overwrite_writer

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
LOCAL_CHECKPOINT_ENV_VAR = "OFFERRANK_LOCAL_CHECKPOINT_DIR"

log = logging.getLogger(__name__)

_materialized_tables: list[str] = []


def get_checkpoint_dir(spark: SparkSession) -> str:
    """This application's own folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting out. It then uses the folder that ``LOCAL_CHECKPOINT_VARIABLE`` names in
    the environment, or one in its warehouse.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        base_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
        if base_dir is None and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        base_dir = base_dir or os.environ.get(LOCAL_CHECKPOINT_ENV_VAR)
        sc.setCheckpointDir(
            base_dir or f"{spark.conf.get('spark.sql.warehouse.dir')}/checkpoints"
        )
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given; otherwise log and return a new path in the checkpoint directory."""
    if not output_dir:
        output_dir = new_scratch_path(spark, "output")
        log.warning("No output folder was given, so this job writes to %s", output_dir)
    return output_dir


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` as Parquet and return a DataFrame that reads it back."""
    safe_overwrite_writer(df, path).save(format="parquet")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch Parquet table to truncate its lineage. Later reads benefit from column pruning."""
    path = new_scratch_path(df.sparkSession, "table")
    df.write.mode("errorifexists").parquet(path)
    _materialized_tables.append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def drop_materialized(*dfs: DataFrame) -> None:
    """Delete the files of ``materialize`` results that are no longer needed. Other tables are ignored."""
    for df in dfs:
        dir_names = {file.split("/")[-2] for file in df.inputFiles()}
        for path in (
            path
            for path in _materialized_tables
            if path.rpartition("/")[2] in dir_names
        ):
            file_system, hadoop_path = resolve_hadoop_path(df.sparkSession, path)
            file_system.delete(hadoop_path, True)


def delete_checkpoint(rdd: RDD) -> None:
    """Delete the checkpoint this application wrote for ``rdd``, if any. It must not be read afterwards."""
    if path := rdd.getCheckpointFile():
        file_system, hadoop_path = resolve_hadoop_path(SparkSession.active(), path)
        file_system.delete(hadoop_path, True)


@contextmanager
def scratch_folder(spark: SparkSession, name: str) -> Iterator[str]:
    """Yield a temporary directory path in the checkpoint directory and delete it on exit."""
    path = new_scratch_path(spark, name)
    try:
        yield path
    finally:
        file_system, hadoop_path = resolve_hadoop_path(spark, path)
        file_system.delete(hadoop_path, True)


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition and materialize ``df`` if it has too few partitions to keep the cluster busy.

    Use before scanning a table repeatedly. Only small tables have few partitions, so large ones are never copied.
    """
    task_slots = get_task_slots(df.sparkSession)
    return (
        df
        if 2 * df.rdd.getNumPartitions() > task_slots
        else materialize(df.repartition(task_slots))
    )


@contextmanager
def temporary_scratch_tables(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables this process materialized in the block. Write all results inside the block."""
    initial_count = len(_materialized_tables)
    try:
        yield
    finally:
        while len(_materialized_tables) > initial_count:
            file_system, hadoop_path = resolve_hadoop_path(
                spark, _materialized_tables.pop()
            )
            file_system.delete(hadoop_path, True)
