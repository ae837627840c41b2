"""Streaming jobs for campaign outcomes, which may include late, duplicate or corrected records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerrank.operators.outcomes import (
    get_contact_outcomes,
    get_best_decile_per_customer,
    aggregate_daily_response,
    get_latest_outcomes,
)
from offerrank.plans.campaign import rank_scored_customers
from offerrank.schema import DECILE, ID, RESPONSES
from offerrank.sources.scratch import resolve_output_dir
from offerrank.sources.tables import stream_table
from offerrank.sources.upsert_table import UpsertTable
from offerrank.streaming.runner import for_each_batch

_LATEST_OUTCOMES_SCHEMA = "id bigint, response bigint, contacted_at timestamp_ltz, received_at timestamp_ltz, deliveries bigint"
_DECILES_SCHEMA = "id bigint, propensity_decile bigint"
_CONTACTS_SCHEMA = (
    "contact_day date, id bigint, contacted_at timestamp_ltz, outcome bigint"
)
_DAILY_RESPONSE_SCHEMA = "contact_day date, propensity_decile bigint, contacts bigint, responders bigint, response_rate double"


def stream_latest_outcomes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert each customer's latest response into a table of labels for the next training run."""
    output_dir = resolve_output_dir(spark, output_dir)
    outcomes_table = UpsertTable(
        spark, f"{output_dir}/latest_outcomes", _LATEST_OUTCOMES_SCHEMA, (ID,)
    )
    latest_df = get_latest_outcomes(
        stream_table(spark, data_dir, RESPONSES, files_per_batch)
    )
    for_each_batch(
        latest_df, outcomes_table.upsert, f"{output_dir}/checkpoints/latest_outcomes"
    )
    return outcomes_table.read()


def stream_daily_response(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain an active campaign's response rate per contact day and decile.

    Deciles are computed once and persisted. Streaming state holds each contact's outcome. Each micro-batch upserts the
    changed contacts and re-aggregates only the affected days, however old they are.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    deciles_table = UpsertTable(
        spark, f"{output_dir}/campaign_deciles", _DECILES_SCHEMA, (ID,)
    )
    contacts_table = UpsertTable(
        spark,
        f"{output_dir}/contacts",
        _CONTACTS_SCHEMA,
        ("contact_day", ID, "contacted_at"),
    )
    daily_table = UpsertTable(
        spark,
        f"{output_dir}/daily_response",
        _DAILY_RESPONSE_SCHEMA,
        ("contact_day", DECILE),
    )
    if not deciles_table.exists():
        deciles_table.replace(
            get_best_decile_per_customer(rank_scored_customers(spark, data_dir))
        )

    def update_daily_response(batch_df: DataFrame) -> None:
        upserted_df = contacts_table.upsert(
            batch_df.sortWithinPartitions("contact_day")
        )
        # Collect the few affected days as literals so the filter is pushed down to the contacts Parquet scans.
        affected_days = [
            row.contact_day
            for row in upserted_df.select("contact_day").distinct().collect()
        ]
        daily_table.upsert(
            aggregate_daily_response(
                contacts_table.read().filter(F.col("contact_day").isin(affected_days)),
                deciles_table.read(),
            )
        )

    outcomes_df = get_contact_outcomes(
        stream_table(spark, data_dir, RESPONSES, files_per_batch)
    )
    for_each_batch(
        outcomes_df, update_daily_response, f"{output_dir}/checkpoints/daily_response"
    )
    return daily_table.read()
