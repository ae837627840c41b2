"""DuckDB SQL reference queries for the evaluation jobs."""

from offerrank.plans.shared_sql import (
    DECILE_FROM_RANK,
    NAN_AS_NULL,
    OPPORTUNITY_SEGMENT,
    RECOMMENDATION,
    VALID_SCORE,
    code_to_string_sql,
)

_VALID_SCORES = (
    f"(SELECT * FROM holdout_scores WHERE response IN (0, 1) AND {VALID_SCORE})"
)

_RANKED_SCORES = f"""(
    SELECT *, {DECILE_FROM_RANK}, {RECOMMENDATION}
    FROM (SELECT *, count(*) OVER (PARTITION BY model_name) AS n,
              row_number() OVER (PARTITION BY model_name ORDER BY propensity_score DESC, id, response) AS score_rank
          FROM {_VALID_SCORES}))"""

_CONFUSION_COUNTS = """
    count(*) FILTER (response = 0 AND propensity_score < cut) AS tn,
    count(*) FILTER (response = 0 AND propensity_score >= cut) AS fp,
    count(*) FILTER (response = 1 AND propensity_score < cut) AS fn,
    count(*) FILTER (response = 1 AND propensity_score >= cut) AS tp,
    if(tp = 0, 0, tp / (tp + fp)) AS precision, if(tp = 0, 0, tp / (tp + fn)) AS recall,
    if(tp = 0, 0, 2 * tp / (2 * tp + fp + fn)) AS f1,
    list_avg([tp / nullif(tp + fn, 0), tn / nullif(tn + fp, 0)]) AS balanced_accuracy"""

_SWEEP = f"""(
    SELECT model_name, step_no, round(cut, 2) AS threshold, {_CONFUSION_COUNTS}
    FROM (SELECT *, if(step_no = 18, '0.95'::DOUBLE, '0.05'::DOUBLE + step_no * '0.049999999999999996'::DOUBLE) AS cut
          FROM (SELECT *, unnest(range(19)) AS step_no FROM {_VALID_SCORES}))
    GROUP BY model_name, step_no, cut)"""

_CURVE_POINTS = f"""(
    SELECT DISTINCT model_name, dense_rank() OVER best_first AS point_no, propensity_score AS threshold,
        sum(1 - response) OVER best_first / nullif(sum(1 - response) OVER (PARTITION BY model_name), 0) AS fpr,
        sum(response) OVER best_first / nullif(sum(response) OVER (PARTITION BY model_name), 0) AS tpr,
        avg(response) OVER best_first AS precision
    FROM {_VALID_SCORES} WINDOW best_first AS (PARTITION BY model_name ORDER BY propensity_score DESC))"""


def _ranking_metrics_sql(scores_sql: str, group_columns: str) -> str:
    """Build a query for ROC-AUC (rank-sum formula) and average precision (mean of the precision at each responder)."""
    return f"""
    SELECT {group_columns}, count(*) AS customers, sum(response)::BIGINT AS responders, avg(propensity_score) AS avg_score,
        (sum(response * mid_rank) - responders * (responders + 1) / 2)
            / nullif(responders * (customers - responders), 0) AS roc_auc,
        avg(rate_so_far) FILTER (response = 1) AS pr_auc
    FROM (SELECT *, avg(response) OVER (PARTITION BY {group_columns} ORDER BY propensity_score DESC) AS rate_so_far,
              (rank() OVER ascending + count(*) OVER ascending) / 2 AS mid_rank
          FROM {scores_sql} WINDOW ascending AS (PARTITION BY {group_columns} ORDER BY propensity_score))
    GROUP BY {group_columns}"""


CONFUSION_MATRIX = f"SELECT model_name, {_CONFUSION_COUNTS} FROM (SELECT *, 0.5 AS cut FROM {_VALID_SCORES}) GROUP BY 1"

CLASSIFICATION_REPORT = f"""
WITH classes AS (
    SELECT model_name, class, count(*) FILTER (response = class AND predicted = class) AS hits,
        count(*) FILTER (response = class) AS support, avg((response = predicted)::INT) AS accuracy,
        if(hits = 0, 0, hits / count(*) FILTER (predicted = class)) AS p, if(hits = 0, 0, hits / support) AS r,
        if(hits = 0, 0, 2 * p * r / (p + r)) AS f
    FROM (SELECT *, (propensity_score >= 0.5)::INT AS predicted, unnest([0, 1]) AS class FROM {_VALID_SCORES})
    GROUP BY model_name, class HAVING bool_or(class IN (response, predicted)))
SELECT model_name, class::VARCHAR AS report_row, p AS precision, r AS recall, f AS f1, support, accuracy FROM classes
UNION ALL
SELECT model_name, 'macro avg', avg(p), avg(r), avg(f), sum(support)::BIGINT, min(accuracy) FROM classes GROUP BY 1
UNION ALL
SELECT model_name, 'weighted avg', weighted_avg(p, support), weighted_avg(r, support), weighted_avg(f, support),
    sum(support)::BIGINT, min(accuracy)
FROM classes GROUP BY 1
"""

THRESHOLD_SWEEP = f"SELECT * EXCLUDE (tn, fp, fn, tp) FROM {_SWEEP}"

BEST_THRESHOLD = f"""
SELECT model_name, threshold, precision, recall, f1, balanced_accuracy, tn, fp, fn, tp FROM {_SWEEP}
QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY f1 DESC, balanced_accuracy DESC, step_no) = 1
"""

RANKING_METRICS = f"SELECT * EXCLUDE avg_score FROM ({_ranking_metrics_sql(_VALID_SCORES, 'model_name')})"

ROC_CURVE = f"""
SELECT model_name, point_no, threshold, fpr, tpr FROM {_CURVE_POINTS}
UNION ALL SELECT DISTINCT model_name, 0, NULL, 0, 0 FROM {_VALID_SCORES}
"""

PR_CURVE = f"""
SELECT model_name, point_no, threshold, precision, tpr AS recall FROM {_CURVE_POINTS}
UNION ALL SELECT DISTINCT model_name, 0, NULL, 1, 0 FROM {_VALID_SCORES}
"""

CALIBRATION_CURVE = f"""
WITH ordered AS (
    SELECT model_name, list(propensity_score ORDER BY propensity_score) AS scores FROM {_VALID_SCORES} GROUP BY model_name),
edges AS (SELECT model_name, [scores[1 + k * (len(scores) - 1) // 10] FOR k IN range(1, 10)] AS cuts FROM ordered)
SELECT model_name, bin_no, count(*) AS customers, avg(propensity_score) AS avg_score, avg(response) AS observed_rate
FROM (SELECT *, len([cut FOR cut IN cuts IF cut < propensity_score]) AS bin_no
      FROM {_VALID_SCORES} JOIN edges USING (model_name))
GROUP BY model_name, bin_no
"""

DECILE_TABLE = f"""
SELECT model_name, propensity_decile, count(*) AS customers, sum(response)::BIGINT AS responders,
    avg(propensity_score) AS avg_score, min(propensity_score) AS min_score, max(propensity_score) AS max_score,
    avg(response) AS response_rate, avg(response) * n / all_responders AS lift,
    sum(response) / all_responders AS capture_rate, max(score_rank) AS cumulative_customers,
    (sum(sum(response)) OVER (PARTITION BY model_name ORDER BY propensity_decile))::BIGINT AS cumulative_responders,
    cumulative_responders / all_responders AS cumulative_capture_rate, max(score_rank) / n AS population_share
FROM (SELECT *, nullif(sum(response) OVER (PARTITION BY model_name), 0) AS all_responders FROM {_RANKED_SCORES})
GROUP BY model_name, propensity_decile, n, all_responders
"""

CAPTURE_RATES = f"""
SELECT model_name, avg(response) FILTER (propensity_decile = 1) / nullif(avg(response), 0) AS top_decile_lift,
    avg((propensity_decile <= 1)::INT) FILTER (response = 1) AS capture_rate_top_10_pct,
    avg((propensity_decile <= 2)::INT) FILTER (response = 1) AS capture_rate_top_20_pct,
    avg((propensity_decile <= 3)::INT) FILTER (response = 1) AS capture_rate_top_30_pct
FROM {_RANKED_SCORES} GROUP BY model_name
"""

LIFT_GAIN_CURVE = f"""
SELECT model_name, propensity_decile, population_share, lift, cumulative_capture_rate FROM ({DECILE_TABLE})
"""

MODEL_RANKING = f"""
SELECT model_name, pr_auc, roc_auc, top_decile_lift,
    row_number() OVER (ORDER BY round(pr_auc, 12) DESC NULLS LAST, round(roc_auc, 12) DESC NULLS LAST,
                                round(top_decile_lift, 12) DESC NULLS LAST, model_name) AS model_rank,
    model_rank = 1 AS selected
FROM ({RANKING_METRICS}) JOIN ({CAPTURE_RATES}) USING (model_name)
"""

BEST_MODEL_REACH = f"""
SELECT model_name, propensity_decile, customers, responders, response_rate, lift, cumulative_capture_rate
FROM ({DECILE_TABLE}) JOIN ({MODEL_RANKING}) USING (model_name) WHERE selected AND propensity_decile <= 3
"""

VALIDATION_METRICS = f"""
SELECT * FROM ({CONFUSION_MATRIX})
JOIN (SELECT model_name, roc_auc, pr_auc FROM ({RANKING_METRICS})) USING (model_name)
JOIN ({CAPTURE_RATES}) USING (model_name)
JOIN (SELECT model_name, threshold AS best_threshold FROM ({BEST_THRESHOLD})) USING (model_name)
"""

VALIDATION_SCORES = f"""
WITH versions AS (SELECT DISTINCT * EXCLUDE response {NAN_AS_NULL} FROM train_customers)
SELECT model_name, score_rank, ranked.id, certain.* EXCLUDE id, response, propensity_score, propensity_decile,
    targeting_recommendation
FROM {_RANKED_SCORES} AS ranked
LEFT JOIN (FROM versions QUALIFY count(*) OVER (PARTITION BY id) = 1) AS certain ON certain.id = ranked.id
"""

_SCORES_BY_SEGMENT = f"""(
    SELECT * FROM {_VALID_SCORES}
    JOIN (SELECT id, 'policy_sales_channel' AS dimension, {code_to_string_sql("policy_sales_channel")} AS segment
          FROM train_customers
          UNION SELECT id, 'cross_sell_opportunity_segment', {OPPORTUNITY_SEGMENT} FROM train_customers) USING (id)
    WHERE segment IS NOT NULL)"""

RANKING_METRICS_BY_SEGMENT = _ranking_metrics_sql(
    _SCORES_BY_SEGMENT, "model_name, dimension, segment"
)
