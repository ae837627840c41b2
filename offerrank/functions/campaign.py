"""Map ranks to deciles, and deciles to campaign actions and reach bands."""

from pyspark.sql import Column

from offerrank.functions.values import case_when
from offerrank.schema import DECILE

DECILES = 10
PRIORITY_DECILES = 3

# (maximum decile, recommended action, reach band) for each tier.
CAMPAIGN_TIERS = (
    (1, "Highest priority campaign", "Top 10%"),
    (3, "Scaled priority outreach", "Top 30%"),
    (5, "Nurture / test campaign", "Middle"),
    (10, "Low priority holdout", "Lower"),
)


def decile_from_rank_sql(rank: str, row_count: str) -> str:
    """Build SQL for ``max(1, ceil(10 (rank - 1) / (row_count - 1)))`` using exact integer arithmetic.

    This bins ranks at their interpolated quantiles, unlike ``ntile``, which assigns remainder rows to the first buckets.
    """
    return f"greatest(1, ({DECILES} * (({rank}) - 1) + {row_count} - 2) DIV greatest({row_count} - 1, 1))"


def targeting_recommendation(decile_col: str = DECILE) -> Column:
    """Return the recommended campaign action for a decile."""
    return case_when(
        [
            (f"{decile_col} <= {limit}", action)
            for limit, action, _ in CAMPAIGN_TIERS[:-1]
        ],
        CAMPAIGN_TIERS[-1][1],
    )


def campaign_band(decile_col: str = DECILE) -> Column:
    """Return the reach band for a decile."""
    return case_when(
        [(f"{decile_col} <= {limit}", band) for limit, _, band in CAMPAIGN_TIERS[:-1]],
        CAMPAIGN_TIERS[-1][2],
    )
