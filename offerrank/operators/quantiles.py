"""Exact, linearly interpolated quantiles, and the summary statistics built on them.

Spark's exact ``percentile`` collects every distinct value of a group in one task. These functions look up only the two
order statistics adjacent to each quantile.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerrank.functions.values import finite_or_null, sql_double, sql_text
from offerrank.operators.joins import materialize_aggregate
from offerrank.operators.selection import order_statistics

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
IQR_MULTIPLIER = 1.5
# The relative rank error of approximate quantiles is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 5_000
# Each scan task builds a sketch and a single task merges them, so their number must not grow with the data.
MAX_SKETCHES = 10_000


def exact_quantiles(
    df: DataFrame,
    value_expr: str,
    probabilities: dict[str, float],
    groups: Sequence[str] = (),
    weight_expr: str = "1",
) -> DataFrame:
    """Return one row per group with non-null values, and one quantile column per named probability.

    Quantiles are linearly interpolated: the 0.75 quantile of 1, 2, 3, 4 is 3.25.
    """
    positions = {
        name: f"({sql_double(prob)} * (value_count - 1))"
        for name, prob in probabilities.items()
    }
    adjacent_positions = [
        f"{round_fn}({pos})"
        for pos in positions.values()
        for round_fn in ("floor", "ceil")
    ]
    quantile_exprs = [
        f"value_at[floor({pos})] + ({pos} - floor({pos})) * (value_at[ceil({pos})] - value_at[floor({pos})])"
        f" AS {name}"
        for name, pos in positions.items()
    ]
    return order_statistics(
        df, value_expr, adjacent_positions, groups, weight_expr
    ).selectExpr(*groups, *quantile_exprs)


def approx_quantiles_sql(value_expr: str, probabilities: Sequence[float]) -> str:
    """Build a SQL aggregate that computes an array of approximate quantiles in one pass, using a mergeable sketch."""
    return f"percentile_approx({value_expr}, array({', '.join(map(sql_double, probabilities))}), {SKETCH_ACCURACY})"


def column_quantiles(
    df: DataFrame, column: str, probabilities: Sequence[float], exact: bool = True
) -> list[float | None]:
    """Return the quantiles of a column's finite values, or all ``None`` if it has none."""
    values_df = df.select(finite_or_null(column).alias("value"))
    if exact:
        quantiles = exact_quantiles(
            values_df, "value", {f"q{i}": prob for i, prob in enumerate(probabilities)}
        ).first()
    else:
        quantiles = (
            values_df.coalesce(MAX_SKETCHES)
            .selectExpr(approx_quantiles_sql("value", probabilities))
            .first()[0]
        )
    return list(quantiles) if quantiles else [None] * len(probabilities)


def summarize_outliers(
    df: DataFrame, column: str, prefix: str, exact: bool = True
) -> DataFrame:
    """Summarize a column's finite values in one row: min, max, quartiles, Tukey fences and outlier count.

    Outliers lie strictly outside the fences, and ``outlier_rate`` is relative to all rows. The counts are exact even
    when the quartiles are approximate.
    """
    q1, median, q3 = column_quantiles(df, column, list(QUARTILES.values()), exact)
    lower, upper = (
        (None, None)
        if q1 is None
        else (q1 - IQR_MULTIPLIER * (q3 - q1), q3 + IQR_MULTIPLIER * (q3 - q1))
    )
    outlier_count_expr = (
        f"count_if(value < {sql_double(lower)} OR value > {sql_double(upper)})"
    )
    return df.select(finite_or_null(column).alias("value")).selectExpr(
        "count(value) AS value_count",
        f"min(value) AS {prefix}_min",
        f"{sql_double(q1)} AS {prefix}_q1",
        f"{sql_double(median)} AS {prefix}_median",
        f"{sql_double(q3)} AS {prefix}_q3",
        f"max(value) AS {prefix}_max",
        f"{sql_double(lower)} AS lower_fence",
        f"{sql_double(upper)} AS upper_fence",
        f"{outlier_count_expr} AS outlier_count",
        f"try_divide({outlier_count_expr}, count(*)) AS outlier_rate",
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the values of numeric columns as ``column_name, value, customers``. Non-finite values count as null."""
    values_df = df.select(
        *(finite_or_null(name).cast("double").alias(name) for name in columns)
    )
    unpivoted_df = values_df.unpivot([], list(columns), "column_name", "value")
    return unpivoted_df.groupBy("column_name", "value").agg(
        F.expr("count(*) AS customers")
    )


def describe_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and exact quartiles of each numeric column."""
    counts_df = materialize_aggregate(value_counts(df, columns))
    quartiles_df = exact_quantiles(
        counts_df, "value", QUARTILES, ["column_name"], "customers"
    )
    stats_sql = ", ".join(
        f"""struct({sql_text(name)} AS column_name, count({name}) AS value_count, avg({name}) AS mean_value,
                   stddev_samp({name}) AS std_value, min({name}) AS min_value, max({name}) AS max_value)"""
        for name in columns
    )
    values_df = df.select(
        *(finite_or_null(name).cast("double").alias(name) for name in columns)
    )
    stats_df = values_df.selectExpr(f"array({stats_sql}) AS moments").selectExpr(
        "inline(moments)"
    )
    # Safe to broadcast: the quartiles have one row per described column.
    return stats_df.join(F.broadcast(quartiles_df), "column_name", "left").select(
        "column_name",
        "value_count",
        "mean_value",
        "std_value",
        "min_value",
        *QUARTILES,
        "max_value",
    )
