"""Scalable join helpers: size-checked broadcast joins and salted joins for hot keys."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, NullType, StringType, StructType

from offerrank.schema import SEED
from offerrank.session import cached, get_shuffle_partitions
from offerrank.sources.scratch import materialize

SMALL_TABLE_ROWS = 50_000
SMALL_TABLE_BYTES = 32 * 2**20
MAX_SALTS = 4_096

_SAMPLES_PER_TASK = 100
_SALT = "_salt"


@dataclass(frozen=True)
class SizedTable:
    """A typically small table, computed once and size-checked on the executors before any row is collected.

    Within the row and byte limits above, it is held as a local relation and broadcast in joins. Otherwise it is
    materialized in the checkpoint folder and uses a shuffle join, where adaptive execution splits skewed partitions.
    """

    rows: DataFrame
    small: bool

    @classmethod
    def of(cls, df: DataFrame) -> "SizedTable":
        with cached(df):
            row_count, size_bytes = df.selectExpr(
                "count(*)", f"coalesce(sum({_row_size_sql(df.schema)}), 0)"
            ).first()
            if row_count <= SMALL_TABLE_ROWS and size_bytes <= SMALL_TABLE_BYTES:
                return cls(
                    df.sparkSession.createDataFrame(df.toArrow(), df.schema), small=True
                )
            return cls(materialize(df), small=False)

    def narrow(self, transform: Callable[[DataFrame], DataFrame]) -> "SizedTable":
        """Apply a filter or projection, which preserves the size bound."""
        return SizedTable(transform(self.rows), self.small)

    def join_to(
        self, left_df: DataFrame, on: str | list[str] | Column, how: str = "inner"
    ) -> DataFrame:
        """Join ``left_df`` with this table, broadcasting this table if it is small."""
        return left_df.join(
            F.broadcast(self.rows) if self.small else self.rows, on, how
        )


def _row_size_sql(schema: StructType) -> str:
    """Build SQL that estimates row size: eight bytes per column plus the length of string, binary and nested values."""
    size_exprs = [f"{8 * len(schema)}L"]
    for field in schema:
        if isinstance(field.dataType, StringType | BinaryType):
            size_exprs.append(f"coalesce(octet_length(`{field.name}`), 0)")
        elif not isinstance(field.dataType, AtomicType | NullType):
            size_exprs.append(f"coalesce(octet_length(to_json(`{field.name}`)), 0)")
    return " + ".join(size_exprs)


def materialize_aggregate(df: DataFrame) -> DataFrame:
    """Materialize an aggregate so that downstream steps can reuse it without rescanning its input."""
    return SizedTable.of(df).rows


def union_all(parts: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), parts
    )


def find_hot_keys(df: DataFrame, key: str) -> list[int]:
    """Return the integer key values with more rows than an average task, estimated from a bounded sample."""
    num_tasks = min(MAX_SALTS, get_shuffle_partitions(df.sparkSession))
    keys = df.select(key).dropna()
    sample = keys.sample(
        min(1.0, num_tasks * _SAMPLES_PER_TASK / max(keys.count(), 1)), SEED
    )
    return sorted(
        row[key]
        for row in sample.groupBy(key)
        .count()
        .filter(f"count > {_SAMPLES_PER_TASK}")
        .collect()
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    hot_keys: Sequence[int],
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` with a large ``lookup_df``, salting ``hot_keys`` to distribute their rows across tasks.

    The salt is derived from the input partition id. It can separate identical rows and, unlike a random salt, is
    deterministic across task retries.
    """
    if not hot_keys:
        return df.join(lookup_df, key, how)
    num_salts = min(MAX_SALTS, get_shuffle_partitions(df.sparkSession))
    is_hot_key = f"{key} IN ({', '.join(f'{value}L' for value in hot_keys)})"
    salted = df.withColumn(
        _SALT, F.expr(f"IF({is_hot_key}, spark_partition_id() % {num_salts}, 0)")
    )
    replicated = lookup_df.withColumn(
        _SALT,
        F.expr(f"explode(IF({is_hot_key}, sequence(0, {num_salts - 1}), array(0)))"),
    )
    return salted.join(replicated, [key, _SALT], how).drop(_SALT)
