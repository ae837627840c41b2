"""Audience filters on gender, vehicle damage, decile and age group, applied after deciles are assigned.

An unset filter matches every non-null value, except the decile filter, which defaults to deciles 1 to 3. An empty list
matches nothing, and null values never match.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerrank.functions.campaign import PRIORITY_DECILES
from offerrank.functions.values import (
    equal_width_bin,
    replace_nan_with_null,
    safe_divide,
)
from offerrank.operators.joins import SizedTable, union_all
from offerrank.operators.key_ranges import KeyRanges
from offerrank.operators.ordering import rank_range_partitioned
from offerrank.schema import (
    AUDIENCES,
    DECILE,
    OPPORTUNITY_SEGMENT,
    PREMIUM,
    SCORE,
    TABLE_TYPES,
    to_ddl,
)
from offerrank.session import create_local_dataframe

AUDIENCE_COLUMN = "audience_name"
DEFAULT_DECILES = tuple(range(1, PRIORITY_DECILES + 1))
HISTOGRAM_BINS = 40

# Maps each filterable string column to the array column that holds its selected values in a saved filter.
_TEXT_FILTERS = {
    "gender": "genders",
    "vehicle_damage": "vehicle_damages",
    "age_group": "age_groups",
}


def audience_condition(
    genders: Sequence[str] | None = None,
    vehicle_damages: Sequence[str] | None = None,
    deciles: Sequence[int] | None = None,
    age_groups: Sequence[str] | None = None,
) -> Column:
    """Build the filter condition for one audience, or for the default audience if no arguments are given."""
    condition = F.col(DECILE).isin(
        list(DEFAULT_DECILES if deciles is None else deciles)
    )
    for column, selected_values in zip(
        _TEXT_FILTERS, (genders, vehicle_damages, age_groups), strict=True
    ):
        condition &= (
            F.col(column).isNotNull()
            if selected_values is None
            else F.col(column).isin(list(selected_values))
        )
    return condition


def create_filter_df(
    spark: SparkSession, name: str, **filter_values: Sequence | None
) -> DataFrame:
    """Create a single-row saved-filter DataFrame from ``audience_condition`` arguments."""
    column_types = TABLE_TYPES[AUDIENCES]
    if unknown_filters := filter_values.keys() - column_types.keys():
        raise ValueError(f"There are no filters named {sorted(unknown_filters)}")
    return create_local_dataframe(
        spark,
        [
            [
                ({AUDIENCE_COLUMN: name} | filter_values).get(column)
                for column in column_types
            ]
        ],
        to_ddl(column_types),
    )


def call_lists(ranked_df: DataFrame, filters_df: DataFrame) -> DataFrame:
    """Select audience members from a materialized table and add ``list_position`` per audience by ``score_rank``."""
    members_df, (max_rank,) = (
        select_audience_members(ranked_df, filters_df),
        ranked_df.selectExpr("coalesce(max(score_rank), 0)").first(),
    )
    return rank_range_partitioned(
        KeyRanges.of_ranks(members_df, "score_rank", max_rank, [AUDIENCE_COLUMN]),
        "list_position",
    )


def select_audience_members(ranked_df: DataFrame, filters_df: DataFrame) -> DataFrame:
    """Return one row for each pair of a saved filter and a row that matches it."""
    return _join_filters(ranked_df, filters_df, "inner").drop(
        "_decile", *_TEXT_FILTERS.values()
    )


def select_unmatched_customers(
    ranked_df: DataFrame, filters_df: DataFrame
) -> DataFrame:
    """Return the rows that match none of the saved filters."""
    return _join_filters(ranked_df, filters_df, "left_anti")


def _join_filters(ranked_df: DataFrame, filters_df: DataFrame, how: str) -> DataFrame:
    """Join rows to the saved filters, exploding the filters by decile to get an equi-join key."""
    decile_expr = f"explode(array_distinct(coalesce(deciles, sequence(1L, {PRIORITY_DECILES}L)))) AS _decile"
    filters_by_decile = SizedTable.of(
        filters_df.selectExpr("* EXCEPT (deciles)", decile_expr)
    )
    predicates = [
        f"{column} IS NOT NULL AND ({filter_column} IS NULL OR array_contains({filter_column}, {column}))"
        for column, filter_column in _TEXT_FILTERS.items()
    ]
    return filters_by_decile.join_to(
        ranked_df, F.expr(" AND ".join([f"{DECILE} = _decile", *predicates])), how
    )


def _aggregate_audience_cells(
    ranked_df: DataFrame,
    filters_df: DataFrame,
    agg_exprs: Sequence[str],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Pre-aggregate by the filterable columns, so the audience join runs on groups instead of individual customers."""
    return select_audience_members(
        ranked_df.groupBy(DECILE, *_TEXT_FILTERS, *group_cols).agg(
            *map(F.expr, agg_exprs)
        ),
        filters_df,
    )


def compute_audience_kpis(ranked_df: DataFrame, filters_df: DataFrame) -> DataFrame:
    """Compute each audience's size, mean score and share in the priority deciles. All are 0 for an empty audience."""
    aggregated_df = _aggregate_audience_cells(
        ranked_df, filters_df, ["count(*) AS members", f"sum({SCORE}) AS score_sum"]
    )
    priority_members_sql = f"sum(IF({DECILE} <= {PRIORITY_DECILES}, members, 0))"
    return (
        union_all([aggregated_df, filters_df.select(AUDIENCE_COLUMN)])
        .groupBy(AUDIENCE_COLUMN)
        .agg(
            F.expr("coalesce(sum(members), 0) AS customers"),
            safe_divide("sum(score_sum)", "sum(members)").alias("avg_score"),
            safe_divide(priority_members_sql, "sum(members)").alias("priority_share"),
        )
    )


def build_segment_hierarchy(ranked_df: DataFrame, filters_df: DataFrame) -> DataFrame:
    """Aggregate each audience by decile and opportunity segment, with an 'All' subtotal row for each decile."""
    agg_exprs = [
        "count(*) AS members",
        f"sum({SCORE}) AS score_sum",
        f"sum({PREMIUM}) AS premium_sum",
        f"count({PREMIUM}) AS premium_count",
    ]
    aggregated_df = _aggregate_audience_cells(
        replace_nan_with_null(ranked_df), filters_df, agg_exprs, [OPPORTUNITY_SEGMENT]
    )
    exploded_df = aggregated_df.withColumn(
        OPPORTUNITY_SEGMENT, F.expr(f"explode(array({OPPORTUNITY_SEGMENT}, 'All'))")
    )
    return exploded_df.groupBy(AUDIENCE_COLUMN, DECILE, OPPORTUNITY_SEGMENT).agg(
        F.expr("sum(members) AS customers"),
        F.expr("sum(score_sum) / sum(members) AS avg_score"),
        F.expr("try_divide(sum(premium_sum), sum(premium_count)) AS avg_premium"),
    )


def compute_score_histogram(
    ranked_df: DataFrame, filters_df: DataFrame, bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Count customers per audience, decile and score bin, using equal-width bins over each audience's score range."""
    aggregated_df = _aggregate_audience_cells(
        ranked_df, filters_df, [f"min({SCORE}) AS low", f"max({SCORE}) AS high"]
    )
    score_bounds_df = aggregated_df.groupBy(AUDIENCE_COLUMN).agg(
        F.expr("min(low) AS low"), F.expr("max(high) AS high")
    )
    members_df = select_audience_members(
        ranked_df, filters_df.join(score_bounds_df, AUDIENCE_COLUMN)
    )
    binned_df = members_df.withColumn(
        "bin_no", equal_width_bin(SCORE, "low", "high", bins)
    )
    return binned_df.groupBy(AUDIENCE_COLUMN, "bin_no", DECILE).agg(
        F.expr(f"min(low + (bin_no - 1) * (high - low) / {bins}) AS bin_start"),
        F.expr("count(*) AS customers"),
    )
