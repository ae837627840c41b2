"""Mergeable quantile sketches of non-negative values, stored as DataFrames (DDSketch; Masson, Rim and Lee, 2019).

A sketch counts values in geometrically growing buckets. Merging sums the counts, so per-day or per-source sketches can
be stored and merged in any order with the same result. Doubles span at most about 37,000 buckets, which bounds the
size of every window partition in this module.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerrank.operators.key_ranges import partition_by_clause

RELATIVE_ERROR = 0.01
MIN_INDEXABLE_VALUE = 1e-9

_GAMMA = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def build_quantile_sketch(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Build a sketch of ``value_col`` per group, returning ``group_cols``, ``bucket`` and the count ``n``.

    Nulls are ignored. Values below ``MIN_INDEXABLE_VALUE`` are counted in the null bucket.
    """
    bucket = F.expr(
        f"IF({value_col} >= {MIN_INDEXABLE_VALUE}D, ceil(ln({value_col}) / {math.log(_GAMMA)}D), NULL) AS bucket"
    )
    return (
        df.filter(f"{value_col} IS NOT NULL")
        .groupBy(*group_cols, bucket)
        .agg(F.count("*").alias("n"))
    )


def merge(sketches: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Merge sketches that have the same values in ``group_cols``."""
    return sketches.groupBy(*group_cols, "bucket").agg(F.sum("n").alias("n"))


def estimate_quantiles(
    sketches: DataFrame, group_cols: Sequence[str], **quantiles: float
) -> DataFrame:
    """Return ``group_cols``, ``n_values`` and one column per named quantile.

    The estimate for quantile q is the value at rank ceil(q * n), accurate to within ``RELATIVE_ERROR``.
    """
    partition_clause = partition_by_clause(group_cols)
    cumulative_counts = sketches.selectExpr(
        *group_cols,
        f"coalesce({2 / (_GAMMA + 1)}D * power({_GAMMA}D, bucket), 0D) AS middle",
        f"sum(n) OVER ({partition_clause} ORDER BY bucket NULLS FIRST) AS reached",
        f"sum(n) OVER ({partition_clause}) AS total",
    )
    quantile_exprs = (
        F.expr(f"min(middle) FILTER (WHERE reached >= {quantile}D * total) AS {name}")
        for name, quantile in quantiles.items()
    )
    return cumulative_counts.groupBy(*group_cols).agg(
        F.max("total").alias("n_values"), *quantile_exprs
    )
