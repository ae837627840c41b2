"""Jobs that validate, ingest, export, score and upsert uploaded customer files."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from offerrank.functions.segments import opportunity_segment
from offerrank.operators.classifiers import LOGISTIC, Candidate
from offerrank.operators.deciles import (
    with_deciles,
    with_recommendation,
    with_score_ranks,
)
from offerrank.operators.features import PROFILE_COLUMNS, with_profile_columns
from offerrank.operators.joins import SizedTable
from offerrank.operators.quality import completeness_by_batch
from offerrank.operators.uploads import (
    to_initial_snapshot,
    check_headers,
    get_customer_upserts,
)
from offerrank.plans.scoring import saved_scorer
from offerrank.schema import (
    CUSTOMER_COLUMNS,
    CUSTOMER_TYPES,
    DECILE,
    ID,
    OPPORTUNITY_SEGMENT,
    RECOMMENDATION,
    SCORE,
    TEST,
    UPLOADS,
    to_ddl,
)
from offerrank.session import run_concurrently
from offerrank.sources.csv_files import read_csv, write_csv
from offerrank.sources.reports import RANKED_CUSTOMERS
from offerrank.sources.scratch import materialize, resolve_output_dir, write_parquet
from offerrank.sources.tables import read_table
from offerrank.sources.upload_store import UploadStore
from offerrank.sources.upsert_table import UpsertTable

# Scored uploads are bucketed into this many partitions. One partition per upload would create millions of small files.
NUM_UPLOAD_BUCKETS = 16

_LINE_KEY_TYPES = {"upload_id": "bigint", "line_no": "bigint"}
_SNAPSHOT_TYPES = (
    CUSTOMER_TYPES
    | {"change_type": "string", "uploaded_at": "timestamp_ltz"}
    | _LINE_KEY_TYPES
)
_SCORED_LINE_TYPES = _LINE_KEY_TYPES | RANKED_CUSTOMERS.columns


def upload_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each uploaded file's header with the column contract: same names, same order, no label column."""
    return check_headers(read_table(spark, data_dir, UPLOADS))


def ingest_uploads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the uploaded files into a table of typed rows. Rejected files and lines are quarantined."""
    return _ingest_accepted_lines(
        spark, data_dir, resolve_output_dir(spark, output_dir)
    ).drop("uploaded_at")


def _ingest_accepted_lines(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    store = UploadStore(spark, f"{output_dir}/uploads")
    store.ingest(read_table(spark, data_dir, UPLOADS))
    return store.accepted()


def null_export_gate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export an upload's accepted lines only if they contain no missing values, and report the incomplete uploads."""
    output_dir = resolve_output_dir(spark, output_dir)
    lines_df = ingest_uploads(spark, data_dir, output_dir)
    completeness = SizedTable.of(
        completeness_by_batch(lines_df, "upload_id", CUSTOMER_COLUMNS)
    )
    export_df = completeness.narrow(lambda df: df.filter("exported")).join_to(
        lines_df, "upload_id", "left_semi"
    )
    incomplete_df = completeness.rows.filter("NOT exported").hint("rebalance")
    run_concurrently(
        spark,
        lambda: write_csv(export_df, f"{output_dir}/complete_uploads"),
        lambda: write_csv(incomplete_df, f"{output_dir}/reports/incomplete_uploads"),
    )
    return completeness.rows


def score_uploads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    candidate: Candidate = LOGISTIC,
) -> DataFrame:
    """Score every accepted line with the saved scorer, assign deciles within each upload and export the result."""
    output_dir = resolve_output_dir(spark, output_dir)
    scorer, lines_df = run_concurrently(
        spark,
        lambda: saved_scorer(spark, data_dir, output_dir, candidate),
        lambda: ingest_uploads(spark, data_dir, output_dir),
    )
    ranked_df = with_score_ranks(
        materialize(scorer.with_score(lines_df)), ties=["line_no"], groups=["upload_id"]
    )
    enriched_df = materialize(
        with_profile_columns(with_recommendation(ranked_df)).select(*_SCORED_LINE_TYPES)
    )
    bucketed_df = enriched_df.selectExpr(
        "*", f"pmod(upload_id, {NUM_UPLOAD_BUCKETS}) AS folder"
    )
    write_csv(
        bucketed_df, f"{output_dir}/predictions/upload_scores", partition_by=["folder"]
    )
    return enriched_df.select(
        *_LINE_KEY_TYPES, ID, SCORE, *PROFILE_COLUMNS, DECILE, RECOMMENDATION
    )


def read_upload_scores(
    spark: SparkSession, output_dir: str, upload_id: int
) -> DataFrame:
    """Read the rows that ``score_uploads`` exported for one upload, scanning only the partition that contains it."""
    scores_df = read_csv(
        spark,
        f"{output_dir}/predictions/upload_scores",
        to_ddl(_SCORED_LINE_TYPES | {"folder": "bigint"}),
    )
    return scores_df.filter(
        f"folder = {upload_id % NUM_UPLOAD_BUCKETS} AND upload_id = {upload_id}"
    ).drop("folder")


def upsert_uploaded_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the uploaded records into the table of customers to be scored, keeping the latest record per customer."""
    output_dir = resolve_output_dir(spark, output_dir)
    table = UpsertTable(
        spark, f"{output_dir}/customers", to_ddl(_SNAPSHOT_TYPES), (ID,)
    )
    _upsert_customers(
        table,
        read_table(spark, data_dir, TEST),
        _ingest_accepted_lines(spark, data_dir, output_dir),
    )
    return table.read().drop("uploaded_at")


def rescore_changed_customers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    candidate: Candidate = LOGISTIC,
) -> DataFrame:
    """Update the score table incrementally: score only new and changed customers, upsert them and recompute deciles.

    Each version of the scorer has its own table, so scores of different models are never ranked together.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    scorer, lines_df = run_concurrently(
        spark,
        lambda: saved_scorer(spark, data_dir, output_dir, candidate),
        lambda: _ingest_accepted_lines(spark, data_dir, output_dir),
    )
    schema = to_ddl(_SNAPSHOT_TYPES | {SCORE: "double"})
    table = UpsertTable(
        spark, f"{output_dir}/customer_scores/{scorer.version}", schema, (ID,)
    )
    _upsert_customers(
        table, read_table(spark, data_dir, TEST), lines_df, scorer.with_score
    )
    scores_df = table.read().select(
        ID, "change_type", opportunity_segment().alias(OPPORTUNITY_SEGMENT), SCORE
    )
    return write_parquet(
        with_deciles(materialize(scores_df)), f"{output_dir}/customer_deciles"
    )


def _upsert_customers(
    table: UpsertTable,
    customers: DataFrame,
    lines_df: DataFrame,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> None:
    """Upsert ``lines_df``, initializing ``table`` from ``customers`` if needed. Only written rows are transformed."""
    if not table.exists():
        table.replace(transform(to_initial_snapshot(customers)))
    table.upsert(transform(get_customer_upserts(table.read(), lines_df)))
