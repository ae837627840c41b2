"""DuckDB SQL reference queries for the data quality jobs."""

from offerrank.plans.shared_sql import NAN_AS_NULL, unpivot_sql

_RAW_TABLES = {
    "train_customers": f"(SELECT * {NAN_AS_NULL} FROM train_customers)",
    "test_customers": f"(SELECT * {NAN_AS_NULL} FROM test_customers)",
    "sample_submission": "(SELECT id, if(isnan(response), NULL, response) AS response FROM sample_submission)",
}
_ATTRIBUTE_STRUCT = """(gender, age, driving_license, region_code, previously_insured, vehicle_age, vehicle_damage,
    annual_premium, policy_sales_channel, vintage)"""
_TEXT_COLUMNS = ["gender", "vehicle_age", "vehicle_damage"]

TABLE_SUMMARY = " UNION ALL ".join(
    f"""SELECT '{table_name}' AS table_name, count(*) AS row_count, (SELECT count(*) FROM (DESCRIBE {table_name})) AS column_count,
            count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {subquery})) AS duplicate_rows,
            count(*) = count(DISTINCT id) AS unique_id
        FROM {table_name}"""
    for table_name, subquery in _RAW_TABLES.items()
)

MISSING_VALUES = " UNION ALL ".join(
    f"""SELECT '{table_name}' AS table_name, column_name, row_count, row_count - present AS missing_count,
            (sum(row_count - present) OVER ())::BIGINT AS table_missing_count
        FROM (UNPIVOT (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM {subquery})
              ON COLUMNS(* EXCLUDE row_count) INTO NAME column_name VALUE present)"""
    for table_name, subquery in _RAW_TABLES.items()
)

REPEATED_IDS = " UNION ALL ".join(
    f"""SELECT '{table_name}' AS table_name, id, count(*) AS row_count, count(DISTINCT whole_row) AS versions,
            row_count - versions AS duplicate_rows, versions > 1 AS conflicting
        FROM {subquery} AS whole_row GROUP BY id HAVING count(*) > 1"""
    for table_name, subquery in _RAW_TABLES.items()
)

LABEL_BALANCE = """
SELECT count(*) FILTER (response = 1) AS responders, count(*) FILTER (response = 0) AS non_responders,
    avg(response) AS positive_rate, avg(1 - response) AS negative_rate
FROM train_customers
"""

SHARED_CUSTOMERS = f"""
WITH train AS (SELECT id, response, {_ATTRIBUTE_STRUCT} AS attributes FROM {_RAW_TABLES["train_customers"]}),
test AS (SELECT id, {_ATTRIBUTE_STRUCT} AS attributes FROM {_RAW_TABLES["test_customers"]}),
marked AS (
    SELECT id, EXISTS (FROM train WHERE train.id = test.id AND train.attributes IS NOT DISTINCT FROM test.attributes)
        AS copied
    FROM test)
SELECT id, train_rows, test_rows, used_for_training, copied_rows
FROM (SELECT id, count(*) AS train_rows, count(*) FILTER (response IN (0, 1)) > 0 AS used_for_training
      FROM train GROUP BY id)
JOIN (SELECT id, count(*) AS test_rows, count(*) FILTER (copied) AS copied_rows FROM marked GROUP BY id) USING (id)
"""

MISALIGNED_IDS = """
SELECT id, coalesce(in_test, 0) AS test_rows, coalesce(in_template, 0) AS template_rows,
    CASE WHEN in_template IS NULL THEN 'only_in_test' WHEN in_test IS NULL THEN 'only_in_template'
         ELSE 'count_differs' END AS finding
FROM (SELECT id, count(*) AS in_test FROM test_customers GROUP BY id)
FULL JOIN (SELECT id, count(*) AS in_template FROM sample_submission GROUP BY id) USING (id)
WHERE in_test IS DISTINCT FROM in_template
"""

CATEGORY_LEVELS = f"""
SELECT column_name, level, count(*) FILTER (in_train) AS train_rows, count(*) FILTER (NOT in_train) AS test_rows,
    CASE WHEN bool_and(in_train) THEN 'train_only' WHEN bool_or(in_train) THEN 'both' ELSE 'test_only' END AS found_in
FROM ({unpivot_sql("train_customers", _TEXT_COLUMNS, "column_name", "level", "true AS in_train")} UNION ALL
      {unpivot_sql("test_customers", _TEXT_COLUMNS, "column_name", "level", "false AS in_train")})
WHERE level IS NOT NULL GROUP BY column_name, level
"""

PREMIUM_OUTLIERS = """
WITH premiums AS (SELECT annual_premium AS premium FROM train_customers WHERE isfinite(annual_premium)),
spread AS (
    SELECT min(premium) AS premium_min, quantile_cont(premium, 0.25) AS premium_q1,
        quantile_cont(premium, 0.5) AS premium_median, quantile_cont(premium, 0.75) AS premium_q3,
        max(premium) AS premium_max, premium_q1 - 1.5 * (premium_q3 - premium_q1) AS lower_fence,
        premium_q3 + 1.5 * (premium_q3 - premium_q1) AS upper_fence
    FROM premiums),
counted AS (
    SELECT *, (SELECT count(*) FROM premiums WHERE premium NOT BETWEEN lower_fence AND upper_fence) AS outlier_count
    FROM spread)
SELECT *, outlier_count / (SELECT nullif(count(*), 0) FROM train_customers) AS outlier_rate FROM counted
"""

AUDIT_FIGURES = f"""
WITH levels AS ({CATEGORY_LEVELS}),
every_table AS (
    SELECT * FROM ({TABLE_SUMMARY})
    JOIN (SELECT DISTINCT table_name, table_missing_count AS missing_values FROM ({MISSING_VALUES}))
    USING (table_name)),
train AS (
    SELECT 'train_customers' AS table_name, * EXCLUDE (negative_rate, lower_fence, upper_fence),
        (SELECT count(*) FROM levels WHERE found_in = 'train_only') AS one_sided_levels
    FROM ({LABEL_BALANCE}) POSITIONAL JOIN ({PREMIUM_OUTLIERS})),
test AS (
    SELECT 'test_customers' AS table_name,
        (SELECT count(*) FROM levels WHERE found_in = 'test_only') AS one_sided_levels,
        (SELECT count(*) FROM (SELECT id FROM train_customers INTERSECT SELECT id FROM test_customers)) AS id_overlap,
        NOT EXISTS ({MISALIGNED_IDS}) AS submission_id_match,
        (SELECT list(column_name) FROM (DESCRIBE train_customers) WHERE column_name <> 'response')
            = (SELECT list(column_name) FROM (DESCRIBE test_customers)) AS columns_match_train)
""" + " UNION ALL ".join(
    f"""SELECT table_name, metric, metric_value
        FROM (SELECT table_name, COLUMNS(* EXCLUDE table_name)::DOUBLE FROM {cte_name})
        UNPIVOT INCLUDE NULLS (metric_value FOR metric IN (COLUMNS(* EXCLUDE table_name)))"""
    for cte_name in ("every_table", "train", "test")
)

SCORE_SET_CHECKS = """
SELECT table_name, model_name, count(*) AS row_count, count(DISTINCT id) AS distinct_ids,
    count(*) - count(score) AS missing_scores, count(*) FILTER (score < 0 OR score > 1) AS out_of_range_scores,
    min(score) AS min_score, max(score) AS max_score,
    missing_scores = 0 AND out_of_range_scores = 0 AND row_count = distinct_ids AS passed
FROM (SELECT *, if(isnan(propensity_score), NULL, propensity_score) AS score
      FROM (SELECT 'scored_customers' AS table_name, 'deployed' AS model_name, * FROM scored_customers
            UNION ALL BY NAME SELECT 'holdout_scores' AS table_name, * FROM holdout_scores))
GROUP BY table_name, model_name
"""
