"""Reports on a campaign list: scored customers with their bands, segments and deciles."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerrank.functions.campaign import campaign_band, targeting_recommendation
from offerrank.functions.values import replace_nan_with_null
from offerrank.operators.joins import SizedTable
from offerrank.operators.ordering import rank_sized_table
from offerrank.schema import (
    DECILE,
    ID,
    OPPORTUNITY_SEGMENT,
    PREMIUM,
    RECOMMENDATION,
    SCORE,
)

FACETS = ("gender", "vehicle_damage", DECILE, "age_group")
CALL_LIST_LENGTH = 1_000


def build_propensity_report(ranked_df: DataFrame) -> DataFrame:
    """Compute customer counts, score statistics and attribute means per decile and opportunity segment.

    Each row also includes the decile's campaign band and recommended action.
    """
    metrics = {
        "customers": "count(*)",
        **{
            f"{agg_func}_{SCORE}": f"{agg_func}({SCORE})"
            for agg_func in ("avg", "min", "max")
        },
        **{f"avg_{column}": f"avg({column})" for column in ("age", PREMIUM, "vintage")},
    }
    grouped = replace_nan_with_null(ranked_df).groupBy(DECILE, OPPORTUNITY_SEGMENT)
    return grouped.agg(
        *(F.expr(f"{agg_expr} AS {name}") for name, agg_expr in metrics.items())
    ).select(
        DECILE,
        campaign_band().alias("campaign_band"),
        targeting_recommendation().alias(RECOMMENDATION),
        OPPORTUNITY_SEGMENT,
        *metrics,
    )


def compute_priority_mix(ranked_df: DataFrame) -> DataFrame:
    """Compute the customer count and mean score per decile, with the decile's recommended action."""
    decile_stats_df = ranked_df.groupBy(DECILE).agg(
        F.expr("count(*) AS customers"), F.expr(f"avg({SCORE}) AS average_score")
    )
    return decile_stats_df.select(
        DECILE,
        targeting_recommendation().alias(RECOMMENDATION),
        "customers",
        "average_score",
    )


def summarize_segments(ranked_df: DataFrame) -> DataFrame:
    """Compute the customer count, mean score and mean premium per decile and opportunity segment."""
    return (
        replace_nan_with_null(ranked_df)
        .groupBy(DECILE, OPPORTUNITY_SEGMENT)
        .agg(
            F.expr("count(*) AS customers"),
            F.expr(f"avg({SCORE}) AS avg_score"),
            F.expr(f"avg({PREMIUM}) AS avg_premium"),
        )
    )


def build_call_list(ranked_df: DataFrame, limit: int = CALL_LIST_LENGTH) -> DataFrame:
    """Return the top ``limit`` rows by score with a ``list_position``. The global window runs on these rows only."""
    top_df = ranked_df.orderBy(F.desc(SCORE), ID, DECILE).limit(limit)
    return top_df.selectExpr(
        f"BIGINT(row_number() OVER (ORDER BY {SCORE} DESC, {ID}, {DECILE})) AS list_position",
        "*",
    )


def list_facet_values(
    ranked_df: DataFrame, facets: Sequence[str] = FACETS
) -> DataFrame:
    """List each facet's distinct non-null values with a ``sort_position``: deciles numerically, text by code point."""
    combinations_df = (
        ranked_df.select(*facets)
        .distinct()
        .selectExpr(*(f"STRING({facet}) AS {facet}" for facet in facets))
    )
    values_df = (
        combinations_df.unpivot([], list(facets), "facet", "facet_value")
        .filter("facet_value IS NOT NULL")
        .distinct()
    )
    sort_keys = [f"IF(facet = '{DECILE}', length(facet_value), 0)", "facet_value"]
    return rank_sized_table(
        SizedTable.of(values_df), sort_keys, ["facet"], "sort_position"
    )
