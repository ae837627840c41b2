"""DuckDB SQL reference queries for the monitoring jobs."""

from offerrank.plans.shared_sql import (
    BANDS,
    CONTACTS,
    RANKED_CUSTOMERS,
    VALID_SCORE,
    code_to_string_sql,
    unpivot_sql,
)

_DRIFT_FEATURES = [
    "gender",
    "vehicle_age",
    "vehicle_damage",
    "previously_insured",
    "age_group",
    "premium_band",
    "vintage_band",
    "region_code",
    "policy_sales_channel",
]
_SCORE_BIN = "least(9, floor(10 * propensity_score))::BIGINT AS bin_no"


def _psi_sql(expected_share: str, actual_share: str, group_column: str) -> str:
    p = f"greatest({expected_share}, 0.0001)"
    q = f"greatest({actual_share}, 0.0001)"
    return f"sum(({q} - {p}) * (ln({q}) - ln({p}))) OVER (PARTITION BY {group_column}) AS psi"


FEATURE_DRIFT = f"""
WITH sides AS (
    SELECT * REPLACE ({code_to_string_sql("region_code")} AS region_code,
        {code_to_string_sql("policy_sales_channel")} AS policy_sales_channel), {BANDS}
    FROM (SELECT * EXCLUDE response, true AS in_train FROM train_customers
          UNION ALL SELECT *, false FROM test_customers))
SELECT *, {_psi_sql("train_share", "test_share", "feature")}
FROM (SELECT feature, level,
          count(*) FILTER (in_train) / (SELECT greatest(1, count(*)) FROM train_customers) AS train_share,
          count(*) FILTER (NOT in_train) / (SELECT greatest(1, count(*)) FROM test_customers) AS test_share
      FROM ({unpivot_sql("sides", _DRIFT_FEATURES, "feature", "level", "in_train")}) GROUP BY feature, level)
"""

SCORE_DRIFT = f"""
WITH holdout AS (
    SELECT model_name, {_SCORE_BIN}, count(*) / sum(count(*)) OVER (PARTITION BY model_name) AS part
    FROM holdout_scores WHERE {VALID_SCORE} GROUP BY 1, 2),
campaign AS (
    SELECT {_SCORE_BIN}, count(*) / sum(count(*)) OVER () AS part FROM scored_customers WHERE {VALID_SCORE} GROUP BY 1)
SELECT *, {_psi_sql("holdout_share", "campaign_share", "model_name")}
FROM (SELECT model_name, bin_no, coalesce(holdout.part, 0) AS holdout_share,
          coalesce(campaign.part, 0) AS campaign_share
      FROM (SELECT model_name, unnest(range(10)) AS bin_no FROM (SELECT DISTINCT model_name FROM holdout))
      LEFT JOIN holdout USING (model_name, bin_no) LEFT JOIN campaign USING (bin_no))
"""

RESPONSE_BY_DECILE = f"""
WITH outcomes AS (
    SELECT propensity_decile, response
    FROM (SELECT id, min(propensity_decile) AS propensity_decile FROM {RANKED_CUSTOMERS} GROUP BY id)
    LEFT JOIN (FROM campaign_responses WHERE response IN (0, 1)
               QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC, response DESC) = 1) USING (id))
SELECT propensity_decile, count(*) AS customers, count(response) AS answered,
    count(*) FILTER (response = 1) AS responders, avg(response) AS response_rate,
    avg(response) / (SELECT nullif(avg(response), 0) FROM outcomes) AS lift
FROM outcomes GROUP BY propensity_decile
"""

CALIBRATION_BY_MONTH = f"""
SELECT *, sum(abs(avg_score - observed_rate) * contacts) OVER whole_month / sum(contacts) OVER whole_month
    AS calibration_error
FROM (SELECT date_trunc('month', contact_day)::DATE AS contact_month, {_SCORE_BIN}, count(*) AS contacts,
          avg(propensity_score) AS avg_score, avg(outcome) AS observed_rate
      FROM {CONTACTS} JOIN (SELECT DISTINCT id, propensity_score FROM scored_customers WHERE {VALID_SCORE}) USING (id)
      GROUP BY 1, 2)
WINDOW whole_month AS (PARTITION BY contact_month)
"""
