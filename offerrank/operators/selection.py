"""Compute order statistics and bucket rows by sort position, without a global sort.

Row counts per key range identify the ranges that contain a requested position. Only those are shuffled, and only as
counts per distinct key. ``positions`` are zero-based SQL expressions that may use ``value_count``, the group's size.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerrank.functions.values import typed_literal, content_hash_sql
from offerrank.operators.joins import SizedTable
from offerrank.operators.key_ranges import (
    RANGE_KEY,
    KeyRanges,
    alias_key_columns,
    partition_by_clause,
)
from offerrank.operators.ordering import count_duplicates, expand_duplicates
from offerrank.session import cached


def order_statistics(
    df: DataFrame,
    value_expr: str,
    positions: Sequence[str],
    groups: Sequence[str] = (),
    weight_expr: str = "1",
) -> DataFrame:
    """Return ``value_count`` and the position-to-value map ``value_at`` for each group with non-null values.

    Each row counts ``weight_expr`` times. Out-of-range positions are omitted from the map.
    """
    stats_df = _find_keys_at_positions(
        df.filter(f"{value_expr} IS NOT NULL"),
        [value_expr],
        positions,
        groups,
        weight_expr,
    ).rows
    return stats_df.selectExpr(
        *groups,
        "value_count",
        "transform_values(_found, (_, cut) -> cut.key._key0) AS value_at",
    )


def bucket_by_position(
    df: DataFrame,
    order_by: Sequence[str],
    positions: Sequence[str],
    output_col: str,
    groups: Sequence[str] = (),
) -> DataFrame:
    """Add a bucket number per group: 1 for rows up to the first of the ascending ``positions``, 2 up to the next, etc.

    Once the boundary keys are known, this is a plain projection. Rows that tie on ``order_by`` are numbered only if
    they span a boundary. Tied rows should be exact duplicates, or ``order_by`` should end with a content hash.
    """
    bounds_expr = (
        f"array({', '.join(f'_found[{position}]' for position in positions)}) AS _cuts"
    )
    bounds = _find_keys_at_positions(df, order_by, positions, groups).narrow(
        lambda keys_df: keys_df.selectExpr(*groups, bounds_expr)
    )
    columns = [f"`{column}`" for column in df.columns]
    bound_refs = [f"_cuts[{i}]" for i in range(len(positions))]
    keyed_df = _with_bucket_bounds(
        df.selectExpr("*", f"struct({', '.join(alias_key_columns(order_by))}) AS _key"),
        bounds,
        groups,
    )

    def assign_buckets(input_df: DataFrame, past_bound_template: str) -> DataFrame:
        bucket_index = " + ".join(
            f"IF({past_bound_template.format(cut=bound)}, 1, 0)" for bound in bound_refs
        )
        return input_df.selectExpr(*columns, f"1L + {bucket_index} AS {output_col}")

    if bounds.rows.filter("exists(_cuts, cut -> cut.splits_ties)").isEmpty():
        return assign_buckets(keyed_df, "_key > {cut}.key")
    is_boundary_tie = " OR ".join(
        f"{bound}.splits_ties AND _key = {bound}.key" for bound in bound_refs
    )
    tie_window = f"OVER ({partition_by_clause([*groups, '_key'])} ORDER BY {content_hash_sql(df.columns)} ROWS UNBOUNDED PRECEDING)"
    tie_counts_df = _with_bucket_bounds(
        count_duplicates(keyed_df.filter(is_boundary_tie).select(*columns, "_key")),
        bounds,
        groups,
    )
    numbered_df = expand_duplicates(
        tie_counts_df.withColumn(
            "_earlier", F.expr(f"sum(_copies) {tie_window} - _copies")
        )
    )
    return assign_buckets(
        keyed_df.filter(f"NOT ({is_boundary_tie})"), "_key > {cut}.key"
    ).unionByName(
        assign_buckets(
            numbered_df,
            "_key > {cut}.key OR _key = {cut}.key AND _earlier + _copy > {cut}.ties_within",
        )
    )


def _find_keys_at_positions(
    df: DataFrame,
    order_by: Sequence[str],
    positions: Sequence[str],
    groups: Sequence[str],
    weight_expr: str = "1",
) -> SizedTable:
    """Return, per group, ``value_count`` and the map ``_found`` from position to ``(key, ties_within, splits_ties)``.

    ``ties_within`` counts the key's rows up to and including the position, and ``splits_ties`` is true if more follow.
    The input is scanned once; the search passes run over a cached projection of its keys.
    """
    keys = [f"_key{i}" for i in range(len(order_by))]
    with cached(
        df.selectExpr(
            *groups, *alias_key_columns(order_by), f"{weight_expr} AS _weight"
        )
    ) as keys_df:
        return SizedTable.of(
            _search_ranges(KeyRanges.of(keys_df, keys, groups), positions)
        )


def _search_ranges(ranges: KeyRanges, positions: Sequence[str]) -> DataFrame:
    keys, groups = ranges.order, ranges.groups
    in_range = "position -> position >= _rows_before AND position < _rows_before + _rows_inside"
    positions_expr = (
        f"filter(array_distinct(array({', '.join(positions)})), {in_range}) AS _wanted"
    )
    totals_df = ranges.span_totals({"_rows": "_weight"}).withColumnRenamed(
        "_rows_total", "value_count"
    )
    target_ranges = SizedTable.of(
        totals_df.selectExpr(
            RANGE_KEY, "_rows_before", "value_count", positions_expr
        ).filter("size(_wanted) > 0")
    )

    key_counts_df = (
        target_ranges.join_to(ranges.rows, RANGE_KEY, "left_semi")
        .groupBy(RANGE_KEY, *keys)
        .agg(F.expr("sum(_weight) AS _ties"))
    )
    cumulative_df = target_ranges.join_to(key_counts_df, RANGE_KEY).withColumn(
        "_end", F.expr(f"_rows_before + sum(_ties) {ranges.window()}")
    )
    matches_df = cumulative_df.selectExpr("*", "explode(_wanted) AS _at").filter(
        "_at >= _end - _ties AND _at < _end"
    )
    bound_fields = f"struct({', '.join(keys)}) AS key, _at + 1 - (_end - _ties) AS ties_within, _at + 1 < _end AS splits_ties"
    grouped = matches_df.groupBy(
        *(F.expr(f"{RANGE_KEY}.{group} AS {group}") for group in groups), "value_count"
    )
    return grouped.agg(
        F.expr(
            f"map_from_entries(collect_list(struct(_at, struct({bound_fields})))) AS _found"
        )
    )


def _with_bucket_bounds(
    df: DataFrame, bounds: SizedTable, groups: Sequence[str]
) -> DataFrame:
    """Add each group's bucket boundaries as ``_cuts``, using a null-safe join, or a literal if there are no groups."""
    if groups:
        join_key_expr = f"struct({', '.join(groups)}) AS _group"
        bounds_by_group = bounds.narrow(
            lambda bounds_df: bounds_df.selectExpr(join_key_expr, "_cuts")
        )
        return bounds_by_group.join_to(df.selectExpr("*", join_key_expr), "_group")
    bounds_row = bounds.rows.first()
    bound_values = bounds_row.asDict(recursive=True)["_cuts"] if bounds_row else None
    return df.withColumn(
        "_cuts",
        typed_literal(
            bound_values, bounds.rows.schema["_cuts"].dataType.simpleString()
        ),
    )
