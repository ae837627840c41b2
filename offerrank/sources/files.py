"""Path utilities and I/O for small text and JSON files, using the same Hadoop file system as Spark."""

import json
import posixpath
import re
from bisect import bisect_left
from collections.abc import Callable
from contextlib import closing
from typing import Any

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from offerrank.errors import MissingInputError

_created_dirs: set[str] = set()


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def require_path(spark: SparkSession, path: str, description: str) -> None:
    if not exists(spark, path):
        raise MissingInputError(f"{description} is absent: nothing at {path}")


def count_sequential_paths(
    spark: SparkSession, path_for_index: Callable[[int], str]
) -> int:
    """Count the existing paths numbered 0, 1, 2, ..., assuming no gaps. Binary search avoids a directory listing."""
    upper_bound = 1
    while exists(spark, path_for_index(upper_bound - 1)):
        upper_bound *= 2
    return bisect_left(
        range(upper_bound),
        True,
        lo=upper_bound // 2,
        key=lambda index: not exists(spark, path_for_index(index)),
    )


def glob_paths(spark: SparkSession, base_dir: str, pattern: str) -> list[str]:
    """Return the sorted paths under ``base_dir`` that match the glob ``pattern``."""
    file_system, hadoop_path = resolve_hadoop_path(
        spark, re.sub(r"([][{}*?\\])", r"\\\1", base_dir) + f"/{pattern}"
    )
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    )


def safe_overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return a writer that overwrites the table at ``path``. Raises if existing data was not written by this library.

    A hidden marker file next to the table records ownership. It is created first, so a failed write can be retried.
    """
    parent, name = posixpath.split(path.rstrip("/"))
    marker_path = posixpath.join(parent, f".{name}.offerrank")
    if not exists(df.sparkSession, marker_path):
        if exists(df.sparkSession, path):
            raise FileExistsError(
                f"{path} was not written by offerrank and is left alone; choose another folder"
            )
        write_text(df.sparkSession, marker_path, "")
    return df.write.mode("overwrite").options(
        path=path, partitionOverwriteMode="static"
    )


def register_new_dir(spark: SparkSession, path: str) -> None:
    """If ``path`` does not exist yet, register it so ``delete_if_owned`` may delete it. Call before writing to it."""
    if not exists(spark, path):
        _created_dirs.add(path)


def delete_if_owned(spark: SparkSession, path: str) -> None:
    """Delete a superseded directory, but only if the current process created it."""
    if path in _created_dirs:
        _created_dirs.remove(path)
        file_system, hadoop_path = resolve_hadoop_path(spark, path)
        file_system.delete(hadoop_path, True)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, True)) as stream:
        stream.write(bytearray(text.encode()))


def read_text(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_json(spark: SparkSession, path: str, document: dict[str, Any]) -> None:
    write_text(spark, path, json.dumps(document, indent=2, ensure_ascii=False) + "\n")


def read_json(spark: SparkSession, path: str) -> dict[str, Any]:
    return json.loads(read_text(spark, path))
