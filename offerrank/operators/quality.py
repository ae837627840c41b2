"""Data quality checks. They report findings and never drop rows.

NaN is treated as null throughout. Tables are compared with a union and aggregation rather than a join, so skewed ids
are partially aggregated before the shuffle. Whole rows are compared by their digests.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerrank.errors import OutputValidationError
from offerrank.functions.campaign import DECILES
from offerrank.functions.values import (
    replace_nan_with_null,
    null_count,
    row_digest,
    sql_text,
)
from offerrank.operators.joins import find_hot_keys, union_all
from offerrank.schema import (
    ATTRIBUTE_COLUMNS,
    DECILE,
    HAS_VALID_SCORE,
    ID,
    IS_LABELLED,
    LABEL,
    SCORE,
    SUBMISSION_TEMPLATE,
    TEST,
    TEXT_COLUMNS,
    TRAIN,
)
from offerrank.session import run_concurrently, get_task_slots
from offerrank.sources.tables import RawBundle

DIGESTS_PER_TASK = 500_000


def missing_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count, null count and table-wide null count per table and column, including for empty tables."""
    return union_all([_count_missing_values(name, df) for name, df in tables.items()])


def _count_missing_values(table_name: str, df: DataFrame) -> DataFrame:
    null_count_exprs = {name: f"count(*) - count(`{name}`)" for name in df.columns}
    counts_df = replace_nan_with_null(df).selectExpr(
        "count(*) AS row_count",
        f"map({', '.join(f'{sql_text(name)}, {expr}' for name, expr in null_count_exprs.items())}) AS gaps",
        f"{' + '.join(null_count_exprs.values())} AS table_missing_count",
    )
    return counts_df.selectExpr(
        "*", "explode(gaps) AS (column_name, missing_count)"
    ).selectExpr(
        f"{sql_text(table_name)} AS table_name",
        "column_name",
        "row_count",
        "missing_count",
        "table_missing_count",
    )


def _aggregate_by_id(
    tables: Mapping[str, DataFrame], keys: Sequence[str], agg_exprs: Sequence[str]
) -> DataFrame:
    """Group each table's distinct rows by ``keys``, which include the id, and apply the SQL ``agg_exprs``.

    Each distinct row has ``table_name``, the id, ``row_count`` and ``versions`` (always 1, for summing). Most ids occur
    once, so map-side aggregation would only consume task memory. They are first repartitioned into bounded partitions.
    Null ids and hot keys would skew those partitions, so they are aggregated map-side instead.
    """
    digests_df = union_all(
        [
            replace_nan_with_null(df).select(
                F.lit(name).alias("table_name"),
                ID,
                row_digest(df.columns).alias("digest"),
            )
            for name, df in tables.items()
        ]
    )

    def aggregate_digests(df: DataFrame) -> DataFrame:
        by_digest = df.groupBy("table_name", ID, "digest")
        counts_df = by_digest.agg(
            F.expr("count(*) AS row_count"), F.expr("1 AS versions")
        )
        return counts_df.groupBy(*keys).agg(*map(F.expr, agg_exprs))

    spark = digests_df.sparkSession
    row_count, hot_keys = run_concurrently(
        spark, digests_df.count, lambda: find_hot_keys(digests_df, ID)
    )
    is_hot = F.col(ID).isNull() | F.col(ID).isin(hot_keys)
    repartitioned_df = digests_df.filter(~is_hot).repartition(
        max(get_task_slots(spark), math.ceil(row_count / DIGESTS_PER_TASK)), ID
    )
    return aggregate_digests(repartitioned_df).unionByName(
        aggregate_digests(digests_df.filter(is_hot))
    )


def find_duplicate_ids(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the duplicate ids in each table, distinguishing exact duplicates from conflicting versions."""
    return (
        _aggregate_by_id(
            tables,
            ["table_name", ID],
            ["sum(row_count) AS row_count", "sum(versions) AS versions"],
        )
        .filter("row_count > 1")
        .selectExpr(
            "*", "row_count - versions AS duplicate_rows", "versions > 1 AS conflicting"
        )
    )


def audit_ids(bundle: RawBundle) -> DataFrame:
    """Return one row with the results of all id checks on the raw tables, computed from a single grouping.

    ``tables`` lists each table's shape, its exact duplicate rows (excluding first occurrences) and whether its ids are
    unique. The other columns count the ids in both train and test, and the ids whose row counts differ between test
    and the template.
    """
    tables = bundle.by_name()
    per_table_exprs = [
        f"sum(IF(table_name = '{name}', {count_col}, 0)) AS {name}_{count_col}"
        for name in tables
        for count_col in ("row_count", "versions")
    ]
    summaries_sql = ", ".join(
        f"""struct('{name}' AS table_name, coalesce(sum({name}_row_count), 0) AS row_count,
                   {len(df.columns)}L AS column_count,
                   coalesce(sum({name}_row_count - {name}_versions), 0) AS duplicate_rows,
                   count_if({name}_row_count > 1) = 0 AS unique_id)"""
        for name, df in tables.items()
    )
    per_id_df = _aggregate_by_id(tables, [ID], per_table_exprs)
    return per_id_df.selectExpr(
        f"array({summaries_sql}) AS tables",
        f"count_if({TRAIN}_row_count > 0 AND {TEST}_row_count > 0) AS id_overlap",
        f"count_if({TEST}_row_count <> {SUBMISSION_TEMPLATE}_row_count) AS misaligned_ids",
    )


def _compare_row_counts(
    left_df: DataFrame, right_df: DataFrame, counts: tuple[str, str]
) -> DataFrame:
    """Count the occurrences of each distinct row in each of two tables with the same columns."""
    combined_df = left_df.selectExpr("*", "true AS _left").unionByName(
        right_df.selectExpr("*", "false AS _left")
    )
    return combined_df.groupBy(*left_df.columns).agg(
        F.expr(f"count_if(_left) AS {counts[0]}"),
        F.expr(f"count_if(NOT _left) AS {counts[1]}"),
    )


def find_misaligned_ids(test_df: DataFrame, template_df: DataFrame) -> DataFrame:
    """Return the ids whose row counts differ between the two tables. Empty only if the rows match one-to-one by id."""
    counts_df = _compare_row_counts(
        test_df.select(ID), template_df.select(ID), ("test_rows", "template_rows")
    )
    finding_expr = """CASE WHEN template_rows = 0 THEN 'only_in_test'
                      WHEN test_rows = 0 THEN 'only_in_template' ELSE 'count_differs' END AS finding"""
    return counts_df.filter("test_rows <> template_rows").selectExpr("*", finding_expr)


def compare_category_levels(
    train_df: DataFrame, test_df: DataFrame, columns: Sequence[str] = TEXT_COLUMNS
) -> DataFrame:
    """Count train and test rows per column and non-null level (exact match); ``found_in`` says where it occurs."""
    train_levels_df, test_levels_df = (
        df.unpivot([], list(columns), "column_name", "level").filter(
            "level IS NOT NULL"
        )
        for df in (train_df, test_df)
    )
    found_in_expr = """CASE WHEN test_rows = 0 THEN 'train_only'
                       WHEN train_rows = 0 THEN 'test_only' ELSE 'both' END AS found_in"""
    return _compare_row_counts(
        train_levels_df, test_levels_df, ("train_rows", "test_rows")
    ).selectExpr("*", found_in_expr)


def find_overlapping_customers(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Return the ids in both tables. ``copied_rows`` counts test rows matching a training row on all ten attributes."""
    digest = row_digest(ATTRIBUTE_COLUMNS).alias("digest")
    combined_df = union_all(
        [
            replace_nan_with_null(train_df).select(
                ID,
                digest,
                F.expr("true AS in_train"),
                F.expr(f"{IS_LABELLED} AS labelled"),
            ),
            replace_nan_with_null(test_df).select(
                ID, digest, F.expr("false AS in_train")
            ),
        ]
    )
    versions_df = combined_df.groupBy(ID, "digest").agg(
        F.expr("count_if(in_train) AS train_copies"),
        F.expr("count_if(NOT in_train) AS test_copies"),
        F.expr("count_if(labelled) AS labelled_copies"),
    )
    per_id_df = versions_df.groupBy(ID).agg(
        F.expr("sum(train_copies) AS train_rows"),
        F.expr("sum(test_copies) AS test_rows"),
        F.expr("sum(labelled_copies) > 0 AS used_for_training"),
        F.expr("sum(IF(train_copies > 0, test_copies, 0)) AS copied_rows"),
    )
    return per_id_df.filter("train_rows > 0 AND test_rows > 0")


def compute_label_balance(train_df: DataFrame) -> DataFrame:
    """Return one row with the count of each class and the class rates among labelled rows."""
    return train_df.selectExpr(
        f"count_if({LABEL} = 1) AS responders",
        f"count_if({LABEL} = 0) AS non_responders",
        f"avg({LABEL}) AS positive_rate",
        f"1 - avg({LABEL}) AS negative_rate",
    )


def compare_schemas(train_df: DataFrame, test_df: DataFrame) -> dict[str, bool]:
    """Check that the test schema matches the training schema in column names, order and types, and has no label."""
    attribute_dtypes = [column for column in train_df.dtypes if column[0] != LABEL]
    return {
        "columns_match_train": [name for name, _ in attribute_dtypes]
        == test_df.columns,
        "types_match_train": attribute_dtypes == test_df.dtypes,
        "label_in_test": LABEL in test_df.columns,
    }


def completeness_by_batch(
    df: DataFrame, batch_col: str, columns: Sequence[str]
) -> DataFrame:
    """Count missing values per batch. ``exported`` is true only for batches with none."""
    null_counts_df = replace_nan_with_null(df).select(
        batch_col, null_count(columns).alias("gaps")
    )
    return null_counts_df.groupBy(batch_col).agg(
        F.expr("count(*) AS row_count"),
        F.expr("sum(gaps) AS missing_values"),
        F.expr("count_if(gaps > 0) AS incomplete_rows"),
        F.expr("sum(gaps) = 0 AS exported"),
    )


def with_not_null_assertion(df: DataFrame, dataset_name: str) -> DataFrame:
    """Add an assertion that fails any action on the first missing value, so an incomplete export is never committed."""
    assertion = F.assert_true(
        null_count(df.columns) == 0, f"{dataset_name} holds a missing value"
    )
    return replace_nan_with_null(df).filter(assertion.isNull())


def check_score_sets(scores: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Validate each score set. ``passed`` is true if all scores are non-null and in [0, 1], and all ids are unique."""
    score_sets = replace_nan_with_null(scores).groupBy(*groups)
    stats_df = score_sets.agg(
        F.expr("count(*) AS row_count"),
        F.expr(f"count(DISTINCT {ID}) AS distinct_ids"),
        F.expr(f"count_if({SCORE} IS NULL) AS missing_scores"),
        F.expr(f"count_if(NOT ({HAS_VALID_SCORE})) AS out_of_range_scores"),
        F.expr(f"min({SCORE}) AS min_score"),
        F.expr(f"max({SCORE}) AS max_score"),
    )
    return stats_df.selectExpr(
        "*",
        "missing_scores + out_of_range_scores = 0 AND row_count = distinct_ids AS passed",
    )


def require_valid_campaign_list(ranked_df: DataFrame, expected_rows: int) -> None:
    """Raise unless scoring preserved the row count and every score and decile is in range."""
    in_range = f"{HAS_VALID_SCORE} AND {DECILE} >= 1 AND {DECILE} <= {DECILES}"
    row_count, valid_count = ranked_df.selectExpr(
        "count(*)", f"count_if({in_range})"
    ).first()
    if not row_count == valid_count == expected_rows:
        raise OutputValidationError(
            f"Scoring {expected_rows} rows gave {row_count} rows, {row_count - valid_count} of them out of range"
        )
