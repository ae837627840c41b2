"""Measure campaign performance from responses that may be late, duplicated or corrected.

The latest response received is kept, with ties resolved in favour of response 1. Each rule is a plain aggregate, so it
combines duplicates before the shuffle, is independent of arrival order and works in both streaming and batch queries.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerrank.functions.values import utc_date
from offerrank.operators.drift import score_bin
from offerrank.operators.joins import union_all
from offerrank.schema import CUSTOMER_COLUMNS, DECILE, ID, IS_LABELLED, LABEL, SCORE

# Pack the timestamp and response into one integer, so that max() needs only a fixed-width aggregation buffer.
_LATEST_RESPONSE = f"pmod(max(2 * unix_micros(received_at) + {LABEL}), 2)"


def get_contact_outcomes(responses: DataFrame) -> DataFrame:
    """Return the ``outcome`` and UTC ``contact_day`` of each contact, keyed by id and contact time."""
    valid_responses = responses.filter(f"{IS_LABELLED} AND contacted_at IS NOT NULL")
    contacts = valid_responses.groupBy(ID, "contacted_at").agg(
        F.expr(f"{_LATEST_RESPONSE} AS outcome")
    )
    return contacts.withColumn("contact_day", utc_date("contacted_at"))


def get_latest_outcomes(responses: DataFrame) -> DataFrame:
    """Return each id's latest response and delivery count. The latest contact time is the final tiebreaker."""
    return (
        responses.filter(IS_LABELLED)
        .groupBy(ID)
        .agg(
            F.expr(f"max(struct(received_at, {LABEL}, contacted_at)) AS latest"),
            F.expr("count(*) AS deliveries"),
        )
        .select(
            ID,
            f"latest.{LABEL}",
            "latest.contacted_at",
            "latest.received_at",
            "deliveries",
        )
    )


def join_scores_with_responses(scored: DataFrame, responses: DataFrame) -> DataFrame:
    """Return one row per scored id with its highest score and latest response, if any. Unscored ids are ignored."""
    unioned = union_all(
        [
            scored.select(ID, SCORE),
            responses.filter(IS_LABELLED).select(ID, "received_at", LABEL),
        ]
    )
    customers = unioned.groupBy(ID).agg(
        F.max(SCORE).alias(SCORE), F.expr(f"{_LATEST_RESPONSE} AS {LABEL}")
    )
    return customers.filter(f"{SCORE} IS NOT NULL")


def label_customers_from_responses(
    customers: DataFrame, responses: DataFrame
) -> DataFrame:
    """Return one labelled row per customer with a response. Customer rows sharing an id must be exact duplicates."""
    labels = (
        responses.filter(IS_LABELLED)
        .groupBy(ID)
        .agg(F.expr(f"{_LATEST_RESPONSE} AS {LABEL}"))
    )
    return customers.select(*CUSTOMER_COLUMNS).dropDuplicates([ID]).join(labels, ID)


def get_best_decile_per_customer(ranked: DataFrame) -> DataFrame:
    """Return the best (lowest) decile for each id."""
    return ranked.groupBy(ID).agg(F.min(DECILE).alias(DECILE))


def response_by_decile(ranked: DataFrame, responses: DataFrame) -> DataFrame:
    """Compute customer, response and responder counts, response rate and lift per decile. Unranked ids are ignored."""
    unioned = union_all(
        [
            ranked.select(ID, DECILE),
            responses.filter(IS_LABELLED).select(ID, "received_at", LABEL),
        ]
    )
    customers = unioned.groupBy(ID).agg(
        F.min(DECILE).alias(DECILE), F.expr(f"{_LATEST_RESPONSE} AS outcome")
    )
    count_exprs = [
        "count(*) AS customers",
        "count(outcome) AS answered",
        "count_if(outcome = 1) AS responders",
    ]
    deciles = (
        customers.filter(f"{DECILE} IS NOT NULL")
        .groupBy(DECILE)
        .agg(*map(F.expr, count_exprs))
    )
    # The unpartitioned window processes at most ten rows.
    overall_rate = "try_divide(sum(responders) OVER (), sum(answered) OVER ())"
    rate = "try_divide(responders, answered)"
    return deciles.selectExpr(
        "*", f"{rate} AS response_rate", f"try_divide({rate}, {overall_rate}) AS lift"
    )


def _count_contacts_per_customer(contacts: DataFrame, period_col: str) -> DataFrame:
    """Pre-aggregate contacts per id and period, so that ids with many contacts do not skew later joins."""
    return contacts.groupBy(ID, period_col).agg(
        F.expr("count(*) AS contacts"), F.expr("sum(outcome) AS responders")
    )


def aggregate_daily_response(contacts: DataFrame, deciles: DataFrame) -> DataFrame:
    """Compute contacts, responders and response rate per ``contact_day`` and decile. Unranked ids get decile 0."""
    joined = _count_contacts_per_customer(contacts, "contact_day").join(
        deciles, ID, "left"
    )
    return joined.groupBy(
        "contact_day", F.expr(f"coalesce({DECILE}, 0) AS {DECILE}")
    ).agg(
        F.expr("sum(contacts) AS contacts"),
        F.expr("sum(responders) AS responders"),
        F.expr("sum(responders) / sum(contacts) AS response_rate"),
    )


def calibration_by_month(scored: DataFrame, responses: DataFrame) -> DataFrame:
    """Compute mean score and observed rate per UTC contact month and score bin.

    Each row also includes its month's calibration error, weighted by contact count.
    """
    contacts = get_contact_outcomes(responses).withColumn(
        "contact_month", F.trunc("contact_day", "month")
    )
    scores = scored.groupBy(ID).agg(F.max(SCORE).alias(SCORE))
    bins = (
        _count_contacts_per_customer(contacts, "contact_month")
        .join(scores, ID)
        .groupBy("contact_month", score_bin())
        .agg(
            F.expr("sum(contacts) AS contacts"),
            F.expr(f"sum({SCORE} * contacts) / sum(contacts) AS avg_score"),
            F.expr("sum(responders) / sum(contacts) AS observed_rate"),
        )
    )
    month_window = "OVER (PARTITION BY contact_month)"
    calibration_error = f"sum(contacts * abs(avg_score - observed_rate)) {month_window} / sum(contacts) {month_window}"
    return bins.withColumn("calibration_error", F.expr(calibration_error))
