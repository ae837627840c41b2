"""DuckDB SQL reference queries for the feature jobs that do not depend on a data split or fold assignment."""

from offerrank.plans.shared_sql import (
    BANDS,
    LABELLED,
    OPPORTUNITY_SEGMENT,
    RISK_SEGMENT,
    code_to_string_sql,
    unpivot_sql,
)

_CODE_COLUMNS = ["region_code", "policy_sales_channel"]
_NUMERIC_FEATURES = [
    "age",
    "driving_license",
    "previously_insured",
    "annual_premium",
    "vintage",
    "vehicle_age_encoded",
    "vehicle_damage_flag",
    "not_previously_insured_flag",
    "high_premium_flag",
]
_CATEGORICAL_FEATURES = [
    "gender",
    *_CODE_COLUMNS,
    "vehicle_age",
    "vehicle_damage",
    "age_group",
    "premium_band",
    "vintage_band",
    "customer_risk_segment",
    "cross_sell_opportunity_segment",
]


def _features_sql(table: str) -> str:
    return f"""
    SELECT *, {BANDS},
        coalesce(list_position(['< 1 Year', '1-2 Year', '> 2 Years'], vehicle_age) - 1, -1)::BIGINT
            AS vehicle_age_encoded,
        if(vehicle_damage = 'Yes', 1, 0)::BIGINT AS vehicle_damage_flag,
        1 - previously_insured AS not_previously_insured_flag,
        if(annual_premium >= (SELECT quantile_cont(annual_premium, 0.75) FROM {LABELLED}
                              WHERE isfinite(annual_premium)), 1, 0)::BIGINT AS high_premium_flag,
        {RISK_SEGMENT}, {OPPORTUNITY_SEGMENT}
    FROM (SELECT * REPLACE (if(isfinite(annual_premium), annual_premium, NULL) AS annual_premium,
              {code_to_string_sql("region_code")} AS region_code, {code_to_string_sql("policy_sales_channel")} AS policy_sales_channel)
          FROM {table})"""


NEW_CUSTOMER_FEATURES = _features_sql("test_customers")

BALANCED_WEIGHTS = f"""
SELECT id, response,
    count(*) OVER () / (count(DISTINCT response) OVER () * count(*) OVER (PARTITION BY response)) AS sample_weight
FROM {LABELLED}
"""

ENCODING_MAP = f"""
WITH features AS ({_features_sql(LABELLED)})
SELECT *, (responders + 20 * prior) / (customers + 20) AS encoded_value
FROM (SELECT column_name, category, count(*) AS customers, sum(response)::BIGINT AS responders,
          (SELECT avg(response) FROM features) AS prior
      FROM ({unpivot_sql("features", _CODE_COLUMNS, "column_name", "category", "response")})
      WHERE category IS NOT NULL GROUP BY column_name, category)
"""

NEW_CUSTOMER_ENCODINGS = f"""
WITH rates AS ({ENCODING_MAP})
SELECT id, region_code, policy_sales_channel,
    coalesce(region.encoded_value, (SELECT avg(response) FROM {LABELLED})) AS region_code_response_rate_te,
    coalesce(channel.encoded_value, (SELECT avg(response) FROM {LABELLED})) AS policy_sales_channel_response_rate_te
FROM ({NEW_CUSTOMER_FEATURES})
LEFT JOIN (FROM rates WHERE column_name = 'region_code') AS region ON region.category = region_code
LEFT JOIN (FROM rates WHERE column_name = 'policy_sales_channel') AS channel ON channel.category = policy_sales_channel
"""

ENCODING_SPREAD = f"WITH encodings AS ({NEW_CUSTOMER_ENCODINGS}) " + " UNION ALL ".join(
    f"""SELECT '{column}' AS column_name, count({column}) AS value_count, avg({column}) AS mean_value,
            stddev_samp({column}) AS std_value, min({column}) AS min_value, quantile_cont({column}, 0.25) AS q1,
            quantile_cont({column}, 0.5) AS median, quantile_cont({column}, 0.75) AS q3, max({column}) AS max_value
        FROM encodings"""
    for column in (
        "region_code_response_rate_te",
        "policy_sales_channel_response_rate_te",
    )
)

NUMERIC_SCALING = f"""
WITH features AS ({_features_sql(LABELLED)}),
filled AS (
    SELECT feature, given::DOUBLE AS observed, coalesce(median(observed) OVER (PARTITION BY feature), 0) AS middle
    FROM ({unpivot_sql("features", _NUMERIC_FEATURES, "feature", "given")}))
SELECT feature, count(middle) - count(observed) AS filled_rows, coalesce(min(middle), 0) AS median,
    coalesce(quantile_cont(coalesce(observed, middle), 0.25), 0) AS q1,
    coalesce(quantile_cont(coalesce(observed, middle), 0.75), 0) AS q3, if(q1 = q3, 1, q3 - q1) AS divisor
FROM (SELECT unnest({_NUMERIC_FEATURES}) AS feature) LEFT JOIN filled USING (feature) GROUP BY feature
"""

CATEGORY_CODES = f"""
WITH features AS ({_features_sql(LABELLED)})
SELECT feature, level, count(*) AS customers,
    row_number() OVER (PARTITION BY feature ORDER BY level) - 1 AS ordinal_code,
    row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, level) = 1 AS fills_gaps
FROM ({unpivot_sql("features", _CATEGORICAL_FEATURES, "feature", "level")}) WHERE level IS NOT NULL GROUP BY feature, level
"""
