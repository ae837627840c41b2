"""Assign scored customers to campaign deciles; decile 1 holds the highest scores."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerrank.functions.campaign import (
    DECILES,
    decile_from_rank_sql,
    targeting_recommendation,
)
from offerrank.functions.values import sql_double
from offerrank.operators.ordering import rank_rows
from offerrank.operators.quantiles import column_quantiles
from offerrank.operators.selection import bucket_by_position
from offerrank.schema import DECILE, ID, RECOMMENDATION, SCORE

SCORE_DESC_KEY = f"0 - {SCORE}"


def with_deciles(
    scored: DataFrame, ties: Sequence[str] = (ID,), groups: Sequence[str] = ()
) -> DataFrame:
    """Add each row's exact decile within its group, by descending score then ``ties``, without shuffling the rows."""
    last_positions = [
        f"{decile} * (value_count - 1) DIV {DECILES}" for decile in range(1, DECILES)
    ]
    return bucket_by_position(
        scored, [SCORE_DESC_KEY, *ties], last_positions, DECILE, groups
    )


def with_score_ranks(
    scored: DataFrame, ties: Sequence[str] = (ID,), groups: Sequence[str] = ()
) -> DataFrame:
    """Add ``score_rank`` and the decile. Unlike ``with_deciles``, this requires a full sort."""
    ranked_df = rank_rows(
        scored, [SCORE_DESC_KEY, *ties], groups, "score_rank", "_size"
    )
    return ranked_df.withColumn(
        DECILE, F.expr(decile_from_rank_sql("score_rank", "_size"))
    ).drop("_size")


def with_approximate_deciles(scored: DataFrame) -> DataFrame:
    """Add deciles from nine approximate score quantiles, using two scans and no shuffle. Tied scores share a decile."""
    cutoffs = column_quantiles(
        scored, SCORE, [decile / DECILES for decile in range(1, DECILES)], exact=False
    )
    num_cutoffs_above = " + ".join(
        f"IF({SCORE} < {sql_double(cutoff)}, 1, 0)" for cutoff in cutoffs
    )
    return scored.withColumn(DECILE, F.expr(f"1L + {num_cutoffs_above}"))


def with_recommendation(ranked_df: DataFrame) -> DataFrame:
    """Add the recommended campaign action for each row's decile."""
    return ranked_df.withColumn(RECOMMENDATION, targeting_recommendation())
