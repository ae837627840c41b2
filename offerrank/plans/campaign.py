"""Campaign jobs on scored customers: decile assignment, audience selection and dashboard KPIs.

Jobs use rows with a score in [0, 1], including duplicates. Deciles are always assigned before audience filtering.
``data_dir`` can also be a run's output directory, in which case ``filters_dir`` points to the saved audiences.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerrank.functions.campaign import campaign_band
from offerrank.functions.values import replace_nan_with_null
from offerrank.operators import audiences, campaign
from offerrank.operators.deciles import (
    with_approximate_deciles,
    with_deciles,
    with_recommendation,
    with_score_ranks,
)
from offerrank.operators.evaluation import (
    Evaluation,
    get_selected_model,
    with_model_rank,
)
from offerrank.operators.features import with_profile_columns
from offerrank.operators.joins import materialize_aggregate
from offerrank.schema import (
    AUDIENCES,
    DECILE,
    ID,
    MODEL,
    OPPORTUNITY_SEGMENT,
    PREMIUM,
    RECOMMENDATION,
    SCORE,
)
from offerrank.session import run_concurrently
from offerrank.sources.csv_files import write_csv_per_group
from offerrank.sources.reports import (
    BEST_MODEL_METRICS,
    DECILE_REPORT,
    MODEL_COMPARISON,
    RANKED_CUSTOMERS,
    ReportStore,
)
from offerrank.sources.scores import read_holdout_scores, read_scored_customers
from offerrank.sources.scratch import materialize, resolve_output_dir
from offerrank.sources.tables import read_table

_FILTER_COLUMNS = ("gender", "vehicle_damage", "age_group")
_CALL_LIST_COLUMNS = (
    OPPORTUNITY_SEGMENT,
    "gender",
    "age",
    "vehicle_age",
    "vehicle_damage",
    PREMIUM,
)


def rank_scored_customers(
    spark: SparkSession, data_dir: str, *details: str
) -> DataFrame:
    """Return each scored customer's id, score and decile, plus the raw, band or segment columns in ``details``."""
    return with_deciles(
        with_profile_columns(read_scored_customers(spark, data_dir)).select(
            ID, SCORE, *details
        )
    )


def build_campaign_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scored customers with all raw columns, bands, segments, decile and recommended action."""
    enriched_df = with_profile_columns(
        with_recommendation(with_deciles(read_scored_customers(spark, data_dir)))
    )
    return enriched_df.select(*RANKED_CUSTOMERS.columns)


def propensity_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all scored customers, assign deciles and add the recommended action and campaign band."""
    ranked_df = with_recommendation(
        with_score_ranks(read_scored_customers(spark, data_dir).select(ID, SCORE))
    )
    return ranked_df.select(
        "score_rank",
        ID,
        SCORE,
        DECILE,
        RECOMMENDATION,
        campaign_band().alias("campaign_band"),
    )


def approx_propensity_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign deciles from approximate score quantiles, for when an exact ranking is too expensive."""
    return with_recommendation(
        with_approximate_deciles(
            read_scored_customers(spark, data_dir).select(ID, SCORE)
        )
    )


def propensity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate scored customers by decile, campaign band, recommended action and opportunity segment."""
    return campaign.build_propensity_report(
        rank_scored_customers(
            spark, data_dir, OPPORTUNITY_SEGMENT, "age", PREMIUM, "vintage"
        )
    )


def campaign_priority_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the customer count and mean score per decile and recommended action."""
    return campaign.compute_priority_mix(rank_scored_customers(spark, data_dir))


def facet_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct values available for each audience filter, with their display order."""
    return campaign.list_facet_values(
        rank_scored_customers(spark, data_dir, *_FILTER_COLUMNS)
    )


def filter_audience(spark: SparkSession, data_dir: str, **ticked: list) -> DataFrame:
    """Filter the campaign list by ad hoc ``audience_condition`` arguments, or to the default audience if omitted."""
    return build_campaign_list(spark, data_dir).filter(
        audiences.audience_condition(**ticked)
    )


def top_customers(
    spark: SparkSession, data_dir: str, length: int = campaign.CALL_LIST_LENGTH
) -> DataFrame:
    """Return the highest-scoring customers in the default audience as a sales call list."""
    audience_df = rank_scored_customers(
        spark, data_dir, *_CALL_LIST_COLUMNS, "age_group"
    ).filter(audiences.audience_condition())
    call_list_df = with_recommendation(
        replace_nan_with_null(campaign.build_call_list(audience_df, length))
    )
    return call_list_df.select(
        "list_position", ID, SCORE, DECILE, RECOMMENDATION, *_CALL_LIST_COLUMNS
    )


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the default audience by decile and opportunity segment, with mean score and mean premium."""
    ranked_df = rank_scored_customers(
        spark, data_dir, *_FILTER_COLUMNS, OPPORTUNITY_SEGMENT, PREMIUM
    )
    return campaign.summarize_segments(ranked_df.filter(audiences.audience_condition()))


def audience_kpis(
    spark: SparkSession, data_dir: str, filters_dir: str | None = None
) -> DataFrame:
    """Compute the size, mean score and priority share of each saved audience."""
    filters_df = read_table(spark, filters_dir or data_dir, AUDIENCES)
    return audiences.compute_audience_kpis(
        rank_scored_customers(spark, data_dir, *_FILTER_COLUMNS), filters_df
    )


def score_histogram(
    spark: SparkSession, data_dir: str, filters_dir: str | None = None
) -> DataFrame:
    """Compute a 40-bin score histogram for each saved audience, broken down by decile."""
    filters_df = read_table(spark, filters_dir or data_dir, AUDIENCES)
    return audiences.compute_score_histogram(
        rank_scored_customers(spark, data_dir, *_FILTER_COLUMNS), filters_df
    )


def segment_hierarchy(
    spark: SparkSession, data_dir: str, filters_dir: str | None = None
) -> DataFrame:
    """Roll up each saved audience by decile and opportunity segment."""
    ranked_df = rank_scored_customers(
        spark, data_dir, *_FILTER_COLUMNS, OPPORTUNITY_SEGMENT, PREMIUM
    )
    return audiences.build_segment_hierarchy(
        ranked_df, read_table(spark, filters_dir or data_dir, AUDIENCES)
    )


def export_audiences(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    filters_dir: str | None = None,
) -> DataFrame:
    """Export each saved audience's campaign list to its own CSV directory; empty audiences get a header-only file."""
    filters_df = read_table(spark, filters_dir or data_dir, AUDIENCES)
    members_df = audiences.select_audience_members(
        build_campaign_list(spark, data_dir), filters_df
    )
    export_df = materialize(
        members_df.select(audiences.AUDIENCE_COLUMN, *RANKED_CUSTOMERS.columns)
    )
    write_csv_per_group(
        export_df,
        f"{resolve_output_dir(spark, output_dir)}/audiences",
        filters_df.select(audiences.AUDIENCE_COLUMN),
    )
    return export_df


def executive_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the dashboard tables, read them back and return the headline model and audience KPIs."""
    reports = ReportStore(spark, resolve_output_dir(spark, output_dir))

    def publish_model_reports() -> None:
        evaluation = Evaluation.of(read_holdout_scores(spark, data_dir))
        ranked_models_df = materialize_aggregate(
            with_model_rank(evaluation.metrics).selectExpr(
                "*", "DOUBLE(NULL) AS training_seconds"
            )
        )
        run_concurrently(
            spark,
            lambda: reports.write_all(
                {MODEL_COMPARISON: ranked_models_df, DECILE_REPORT: evaluation.deciles}
            ),
            lambda: reports.write_metrics(
                evaluation.document_of(get_selected_model(ranked_models_df))
            ),
        )

    run_concurrently(
        spark,
        publish_model_reports,
        lambda: reports.write(RANKED_CUSTOMERS, build_campaign_list(spark, data_dir)),
    )
    return compute_headline_kpis(reports)


def compute_headline_kpis(reports: ReportStore) -> DataFrame:
    """Build one KPI row from published reports: selected model metrics, and default audience size and mean score."""
    reports.require(
        MODEL_COMPARISON, DECILE_REPORT, RANKED_CUSTOMERS, BEST_MODEL_METRICS
    )
    selected_model_df = reports.read(MODEL_COMPARISON).filter("selected").select(MODEL)
    top_decile_df = (
        reports.read(DECILE_REPORT)
        .filter(f"{DECILE} = 1")
        .selectExpr(MODEL, "lift AS top_decile_lift")
    )
    model_metrics_df = selected_model_df.join(top_decile_df, MODEL).join(
        reports.read_metrics().drop("top_decile_lift"), MODEL
    )
    metrics_struct = F.struct(
        MODEL, "roc_auc", "pr_auc", "top_decile_lift", "capture_rate_top_30_pct"
    )
    member_scores_df = reports.read(RANKED_CUSTOMERS).select(
        F.when(audiences.audience_condition(), F.col(SCORE)).alias("member_score")
    )
    audience_kpis_df = member_scores_df.selectExpr(
        "count(*) AS scored_rows",
        "count(member_score) AS audience_customers",
        "coalesce(avg(member_score), 0D) AS audience_avg_score",
    )
    return audience_kpis_df.withColumn(
        "model", model_metrics_df.select(metrics_struct).scalar()
    ).select("model.*", *audience_kpis_df.columns)
