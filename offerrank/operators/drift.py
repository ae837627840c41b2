"""Feature and score drift between baseline and current customers, measured by population stability index (PSI)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerrank.functions.bands import BANDS, band_columns
from offerrank.functions.values import format_category_code, safe_divide, sql_double
from offerrank.operators.joins import materialize_aggregate, union_all
from offerrank.schema import CODE_COLUMNS, MODEL, SCORE, TEXT_COLUMNS
from offerrank.session import run_concurrently

DRIFT_FEATURES = (*TEXT_COLUMNS, "previously_insured", *BANDS, *CODE_COLUMNS)
SCORE_BINS = 10
# Lower bound on shares, which keeps PSI finite when a level is missing from one dataset.
MIN_SHARE = 0.0001


def score_bin() -> Column:
    """Return the zero-based, fixed-width bin of the score. A score of 1 falls in the last bin."""
    return F.expr(f"least({SCORE_BINS - 1}, floor({SCORE_BINS} * {SCORE})) AS bin_no")


def _psi_term_sql(baseline_share: str, current_share: str) -> str:
    baseline, current = (
        f"greatest({share}, {sql_double(MIN_SHARE)})"
        for share in (baseline_share, current_share)
    )
    return f"({current} - {baseline}) * ln({current} / {baseline})"


def compute_feature_drift(
    train_df: DataFrame, test_df: DataFrame, features: Sequence[str] = DRIFT_FEATURES
) -> DataFrame:
    """Compute the train and test share of each feature level, including null, and each feature's ``psi``."""
    combined_df = union_all(
        [
            train_df.selectExpr("*", "true AS in_train"),
            test_df.selectExpr("*", "false AS in_train"),
        ]
    )
    features_df = combined_df.withColumns(
        {
            **band_columns(),
            **{name: format_category_code(name) for name in CODE_COLUMNS},
        }
    )
    train_count, test_count = run_concurrently(
        train_df.sparkSession, train_df.count, test_df.count
    )
    shares_df = materialize_aggregate(
        features_df.selectExpr(
            "in_train", *(f"STRING({name}) AS {name}" for name in features)
        )
        .unpivot(["in_train"], list(features), "feature", "level")
        .groupBy("feature", "level")
        .agg(
            safe_divide("count_if(in_train)", f"{train_count}L").alias("train_share"),
            safe_divide("count_if(NOT in_train)", f"{test_count}L").alias("test_share"),
        )
    )
    # Aggregate to one row per feature and broadcast. A window would send all levels of a free-text feature to one task.
    psi_df = shares_df.groupBy("feature").agg(
        F.expr(f"sum({_psi_term_sql('train_share', 'test_share')}) AS psi")
    )
    return shares_df.join(F.broadcast(psi_df), "feature")


def compute_score_drift(holdout_df: DataFrame, campaign_df: DataFrame) -> DataFrame:
    """Compute holdout and campaign shares per model and score bin, including empty bins, and each model's ``psi``."""
    bin_shares = [
        safe_divide(f"count_if(bin_no = {bin_no})", "count(*)")
        for bin_no in range(SCORE_BINS)
    ]
    shares_col = F.array(*bin_shares).alias("shares")
    campaign_shares = campaign_df.select(score_bin()).agg(shares_col).scalar()
    per_model_df = (
        holdout_df.select(MODEL, score_bin())
        .groupBy(MODEL)
        .agg(shares_col)
        .withColumn("campaign", campaign_shares)
    )
    psi = " + ".join(
        _psi_term_sql(f"shares[{bin_no}]", f"campaign[{bin_no}]")
        for bin_no in range(SCORE_BINS)
    )
    return per_model_df.selectExpr(
        "*", f"{psi} AS psi", "posexplode(shares) AS (place, holdout_share)"
    ).selectExpr(
        MODEL,
        "BIGINT(place) AS bin_no",
        "holdout_share",
        "campaign[place] AS campaign_share",
        "psi",
    )
