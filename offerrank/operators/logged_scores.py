"""Join logged hold-out scores to customer attributes. Either table may contain any number of duplicate ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerrank.functions.segments import opportunity_segment
from offerrank.functions.values import (
    format_category_code,
    replace_nan_with_null,
    row_digest,
)
from offerrank.operators.curves import compute_ranking_metrics
from offerrank.operators.deciles import with_recommendation, with_score_ranks
from offerrank.operators.joins import find_hot_keys, salted_join
from offerrank.schema import (
    ATTRIBUTE_COLUMNS,
    DECILE,
    ID,
    LABEL,
    MODEL,
    OPPORTUNITY_SEGMENT,
    RECOMMENDATION,
    SCORE,
)


def get_consistent_attributes(customers: DataFrame) -> DataFrame:
    """Return one row of attributes per id, dropping ids with conflicting attributes. NaN is treated as null."""
    grouped = (
        replace_nan_with_null(customers)
        .withColumn("digest", row_digest(ATTRIBUTE_COLUMNS))
        .groupBy(ID)
    )
    deduplicated = grouped.agg(
        F.expr("min(digest) = max(digest) AS agreed"),
        F.expr(f"any_value(struct({', '.join(ATTRIBUTE_COLUMNS)})) AS one"),
    )
    return deduplicated.filter("agreed").select(ID, "one.*")


def rank_with_attributes(scores: DataFrame, customers: DataFrame) -> DataFrame:
    """Add per-model rank, decile and recommendation to each score row, plus customer attributes where consistent."""
    ranked = with_recommendation(with_score_ranks(scores, [ID, LABEL], [MODEL]))
    joined = salted_join(
        ranked,
        get_consistent_attributes(customers),
        ID,
        find_hot_keys(scores, ID),
        "left",
    )
    return joined.select(
        MODEL,
        "score_rank",
        ID,
        *ATTRIBUTE_COLUMNS,
        LABEL,
        SCORE,
        DECILE,
        RECOMMENDATION,
    )


def evaluate_by_segment(scores: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute each model's ranking metrics per opportunity segment and sales channel.

    A score row is counted once in each distinct segment found among the customer rows with its id.
    """
    dimensions = {
        OPPORTUNITY_SEGMENT: opportunity_segment(),
        "policy_sales_channel": format_category_code("policy_sales_channel"),
    }
    unpivoted = customers.withColumns(dimensions).unpivot(
        [ID], list(dimensions), "dimension", "segment"
    )
    memberships = unpivoted.filter("segment IS NOT NULL").distinct()
    return compute_ranking_metrics(
        salted_join(scores, memberships, ID, find_hot_keys(scores, ID)),
        [MODEL, "dimension", "segment"],
    )
