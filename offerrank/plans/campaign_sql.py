"""DuckDB SQL reference queries for the campaign jobs."""

from offerrank.plans.evaluation_sql import CAPTURE_RATES, MODEL_RANKING
from offerrank.plans.shared_sql import PREMIUM, RANKED_CUSTOMERS

_CAMPAIGN_LIST = (
    f"(SELECT * EXCLUDE (score_rank, n, campaign_band) FROM {RANKED_CUSTOMERS})"
)
_DEFAULT_AUDIENCE_FILTER = (
    "propensity_decile <= 3 AND gender IS NOT NULL AND vehicle_damage IS NOT NULL"
)
_SUMMARY_AGGREGATES = f"count(*) AS customers, avg(propensity_score) AS avg_score, avg({PREMIUM}) AS avg_premium"

PROPENSITY_DECILES = f"""
SELECT score_rank, id, propensity_score, propensity_decile, targeting_recommendation, campaign_band
FROM {RANKED_CUSTOMERS}
"""

PROPENSITY_REPORT = f"""
SELECT propensity_decile, campaign_band, targeting_recommendation, cross_sell_opportunity_segment,
    count(*) AS customers, avg(propensity_score) AS avg_propensity_score,
    min(propensity_score) AS min_propensity_score, max(propensity_score) AS max_propensity_score,
    avg(age) AS avg_age, avg({PREMIUM}) AS avg_annual_premium, avg(vintage) AS avg_vintage
FROM {RANKED_CUSTOMERS} GROUP BY ALL
"""

PRIORITY_MIX = f"""
SELECT propensity_decile, targeting_recommendation, count(*) AS customers, avg(propensity_score) AS average_score
FROM {RANKED_CUSTOMERS} GROUP BY ALL
"""

FACET_VALUES = f"WITH ranked AS {RANKED_CUSTOMERS} " + " UNION ALL ".join(
    f"""SELECT '{column}' AS facet, {column}::VARCHAR AS facet_value, row_number() OVER (ORDER BY {column}) AS sort_position
        FROM ranked WHERE {column} IS NOT NULL GROUP BY {column}"""
    for column in ("gender", "vehicle_damage", "propensity_decile", "age_group")
)

DEFAULT_AUDIENCE = f"SELECT * FROM {_CAMPAIGN_LIST} WHERE {_DEFAULT_AUDIENCE_FILTER}"

TOP_CUSTOMERS = f"""
SELECT row_number() OVER (ORDER BY score_rank) AS list_position, id, propensity_score, propensity_decile,
    targeting_recommendation, cross_sell_opportunity_segment, gender, age, vehicle_age, vehicle_damage,
    {PREMIUM} AS annual_premium
FROM {RANKED_CUSTOMERS} WHERE {_DEFAULT_AUDIENCE_FILTER} QUALIFY list_position <= 1000
"""

SEGMENT_SUMMARY = f"""
SELECT propensity_decile, cross_sell_opportunity_segment, {_SUMMARY_AGGREGATES}
FROM ({DEFAULT_AUDIENCE}) GROUP BY ALL
"""

AUDIENCE_MEMBERS = f"""
SELECT audience_name, listed.*
FROM audience_filters JOIN {_CAMPAIGN_LIST} AS listed
    ON list_contains(coalesce(deciles, [1, 2, 3]), propensity_decile)
    AND list_contains(coalesce(genders, [gender]), gender)
    AND list_contains(coalesce(vehicle_damages, [vehicle_damage]), vehicle_damage)
    AND list_contains(coalesce(age_groups, [age_group]), age_group)
"""

AUDIENCE_KPIS = f"""
SELECT audience_name, count(id) AS customers, coalesce(avg(propensity_score), 0) AS avg_score,
    coalesce(avg((propensity_decile <= 3)::INT), 0) AS priority_share
FROM audience_filters LEFT JOIN ({AUDIENCE_MEMBERS}) USING (audience_name) GROUP BY audience_name
"""

SCORE_HISTOGRAM = f"""
SELECT audience_name, bin_no, propensity_decile, lo + (bin_no - 1) * (hi - lo) / 40 AS bin_start, count(*) AS customers
FROM (SELECT audience_name, propensity_decile, min(propensity_score) OVER (PARTITION BY audience_name) AS lo,
          max(propensity_score) OVER (PARTITION BY audience_name) AS hi,
          if(lo = hi, 1, least(40, 1 + floor(40 * (propensity_score - lo) / (hi - lo))))::BIGINT AS bin_no
      FROM ({AUDIENCE_MEMBERS}))
GROUP BY ALL
"""

SEGMENT_HIERARCHY = f"""
SELECT audience_name, propensity_decile, coalesce(segment, 'All') AS cross_sell_opportunity_segment,
    {_SUMMARY_AGGREGATES}
FROM (SELECT *, cross_sell_opportunity_segment AS segment FROM ({AUDIENCE_MEMBERS}))
GROUP BY audience_name, propensity_decile, ROLLUP (segment)
"""

HEADLINE_FIGURES = f"""
SELECT *
FROM (SELECT model_name, roc_auc, pr_auc, ranking.top_decile_lift, capture_rate_top_30_pct
      FROM ({MODEL_RANKING}) AS ranking JOIN ({CAPTURE_RATES}) USING (model_name) WHERE selected)
POSITIONAL JOIN (
    SELECT count(*) AS scored_rows, count(*) FILTER ({_DEFAULT_AUDIENCE_FILTER}) AS audience_customers,
        coalesce(avg(propensity_score) FILTER ({_DEFAULT_AUDIENCE_FILTER}), 0) AS audience_avg_score
    FROM {RANKED_CUSTOMERS})
"""
