"""Lift and cumulative gain by score decile."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerrank.functions.campaign import PRIORITY_DECILES
from offerrank.operators.deciles import with_deciles
from offerrank.operators.key_ranges import partition_by_clause
from offerrank.schema import DECILE, ID, LABEL, SCORE

CAPTURE_PERCENTS = (10, 20, 30)
LIFT_METRICS = (
    "top_decile_lift",
    *(f"capture_rate_top_{percent}_pct" for percent in CAPTURE_PERCENTS),
)


def build_decile_table(scores: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Compute counts, score statistics, lift and capture rate per non-empty decile. Break ties by id, then response."""
    ranked = with_deciles(scores.select(*groups, ID, LABEL, SCORE), [ID, LABEL], groups)
    deciles = ranked.groupBy(*groups, DECILE).agg(
        F.expr("count(*) AS customers"),
        F.expr(f"count_if({LABEL} = 1) AS responders"),
        *(F.expr(f"{stat}({SCORE}) AS {stat}_score") for stat in ("avg", "min", "max")),
    )
    # These windows process at most ten rows per group.
    overall = f"OVER ({partition_by_clause(groups)})"
    cumulative = f"OVER ({partition_by_clause(groups)} ORDER BY {DECILE})"
    return deciles.selectExpr(
        "*",
        "responders / customers AS response_rate",
        f"try_divide(responders / customers, sum(responders) {overall} / sum(customers) {overall}) AS lift",
        f"try_divide(responders, sum(responders) {overall}) AS capture_rate",
        f"sum(customers) {cumulative} AS cumulative_customers",
        f"sum(responders) {cumulative} AS cumulative_responders",
        f"try_divide(sum(responders) {cumulative}, sum(responders) {overall}) AS cumulative_capture_rate",
        f"sum(customers) {cumulative} / sum(customers) {overall} AS population_share",
    )


def capture_rate_at(percent: int) -> Column:
    """Return a decile table aggregate for the share of responders in the top ``percent``.

    ``percent`` is rounded down to whole deciles, with a minimum of one.
    """
    return F.expr(
        f"max(cumulative_capture_rate) FILTER (WHERE {DECILE} <= {max(1, percent // 10)})"
    )


def summarize_lift(
    deciles: DataFrame,
    groups: Sequence[str] = (),
    percents: Sequence[int] = CAPTURE_PERCENTS,
) -> DataFrame:
    """Return the top-decile lift and the capture rate at each of ``percents``."""
    return deciles.groupBy(*groups).agg(
        F.expr(f"max(lift) FILTER (WHERE {DECILE} = 1) AS top_decile_lift"),
        *(
            capture_rate_at(percent).alias(f"capture_rate_top_{percent}_pct")
            for percent in percents
        ),
    )


def lift_gain_curve(deciles: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Return the data points for the lift and cumulative gain charts."""
    return deciles.select(
        *groups, DECILE, "population_share", "lift", "cumulative_capture_rate"
    )


def compute_campaign_reach(deciles: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Return campaign reach and response metrics for each priority decile."""
    return deciles.filter(f"{DECILE} <= {PRIORITY_DECILES}").select(
        *groups,
        DECILE,
        "customers",
        "responders",
        "response_rate",
        "lift",
        "cumulative_capture_rate",
    )
