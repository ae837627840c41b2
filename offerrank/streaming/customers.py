"""Streaming jobs that score new customers, refresh target encodings and validate uploaded files."""

from pyspark.sql import DataFrame, SparkSession

from offerrank.operators.encoding import (
    GLOBAL_GROUP,
    aggregate_category_counts,
    build_encoding_map,
)
from offerrank.operators.features import (
    PROFILE_COLUMNS,
    normalize_codes_and_premium,
    with_profile_columns,
)
from offerrank.operators.uploads import aggregate_daily_quality
from offerrank.plans.scoring import saved_scorer
from offerrank.schema import CODE_COLUMNS, ID, IS_LABELLED, SCORE, TEST, TRAIN, UPLOADS
from offerrank.sources.scratch import resolve_output_dir
from offerrank.sources.tables import stream_table
from offerrank.sources.upload_store import UploadStore
from offerrank.sources.upsert_table import UpsertTable
from offerrank.streaming.runner import append_to_table, for_each_batch

_CATEGORY_KEY_COLUMNS = ("column_name", "category")
_CATEGORY_COUNTS_SCHEMA = (
    "column_name string, category string, customers bigint, responders bigint"
)
_ENCODING_MAP_SCHEMA = f"{_CATEGORY_COUNTS_SCHEMA}, prior double, encoded_value double"
_DAILY_QUALITY_SCHEMA = "upload_day date, files bigint, refused_files bigint, accepted_lines bigint, rejected_lines bigint"


def stream_score_customers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Score incoming customers with the saved scorer. Deciles are omitted because they require the full dataset."""
    output_dir = resolve_output_dir(spark, output_dir)
    scored_df = saved_scorer(spark, data_dir, output_dir).with_score(
        stream_table(spark, data_dir, TEST, files_per_batch)
    )
    output_df = with_profile_columns(scored_df).select(ID, SCORE, *PROFILE_COLUMNS)
    return append_to_table(
        output_df,
        f"{output_dir}/streamed_scores",
        f"{output_dir}/checkpoints/streamed_scores",
    )


def stream_encoding_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Refresh the smoothed region and sales channel target encodings from running counts of labelled customers.

    Each micro-batch changes the prior and therefore every encoded value, so it publishes a full snapshot of the map.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    counts_table = UpsertTable(
        spark,
        f"{output_dir}/category_counts",
        _CATEGORY_COUNTS_SCHEMA,
        _CATEGORY_KEY_COLUMNS,
    )
    encoding_table = UpsertTable(
        spark, f"{output_dir}/encoding_map", _ENCODING_MAP_SCHEMA, _CATEGORY_KEY_COLUMNS
    )

    def refresh_encoding_map(batch_df: DataFrame) -> None:
        global_counts = (
            counts_table.upsert(batch_df)
            .filter(f"column_name = '{GLOBAL_GROUP}'")
            .first()
        )
        if global_counts:
            categories_df = counts_table.read().filter(
                f"column_name <> '{GLOBAL_GROUP}'"
            )
            encoding_table.replace(
                build_encoding_map(
                    categories_df, global_counts.responders / global_counts.customers
                )
            )

    labelled_df = normalize_codes_and_premium(
        stream_table(spark, data_dir, TRAIN, files_per_batch).filter(IS_LABELLED)
    )
    running_counts_df = aggregate_category_counts(labelled_df, CODE_COLUMNS)
    for_each_batch(
        running_counts_df,
        refresh_encoding_map,
        f"{output_dir}/checkpoints/encoding_map",
    )
    return encoding_table.read()


def stream_upload_quality(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Ingest uploaded files as they arrive and maintain daily counts of accepted and rejected data.

    Uploads are deduplicated against the store's ledger rather than streaming state, which also covers batch ingestion.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    store = UploadStore(spark, f"{output_dir}/uploads")
    quality_table = UpsertTable(
        spark, f"{output_dir}/upload_quality", _DAILY_QUALITY_SCHEMA, ("upload_day",)
    )

    def ingest_batch(batch_df: DataFrame) -> None:
        store.ingest(batch_df)
        quality_table.replace(aggregate_daily_quality(store.ledger()))

    uploads_df = stream_table(spark, data_dir, UPLOADS, files_per_batch)
    for_each_batch(uploads_df, ingest_batch, f"{output_dir}/checkpoints/upload_quality")
    return quality_table.read()
