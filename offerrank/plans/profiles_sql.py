"""DuckDB SQL reference queries for the profile jobs."""

from offerrank.plans.shared_sql import (
    BANDS,
    OPPORTUNITY_SEGMENT,
    PREMIUM,
    PROFILE,
    RISK_SEGMENT,
    unpivot_sql,
)

_PROFILED = f"""(
    SELECT * REPLACE ({PREMIUM} AS annual_premium), {PROFILE}, 'all_customers' AS overall
    FROM train_customers)"""
_REPORT_BANDED = f"""(
    SELECT * REPLACE (if(premium_band = 'nan', 'Premium', premium_band) AS premium_band,
        if(age_group = 'nan', if(age IS NULL, '66+', '18-25'), age_group) AS age_group)
    FROM {_PROFILED})"""
_DIMENSIONS = [
    "gender",
    "vehicle_age",
    "vehicle_damage",
    "previously_insured",
    "premium_band",
]
_SEGMENT = "cross_sell_opportunity_segment"

CUSTOMER_BANDS = f"""
SELECT id, age, {PREMIUM} AS annual_premium, vintage, {BANDS} FROM train_customers
"""

CUSTOMER_SEGMENTS = (
    f"SELECT id, {RISK_SEGMENT}, {OPPORTUNITY_SEGMENT} FROM train_customers"
)

CUSTOMER_PROFILE = f"""
WITH banded AS {_REPORT_BANDED}
SELECT dimension, segment, count(*) AS customers, sum(response)::BIGINT AS responders, avg(response) AS response_rate,
    avg(age) AS avg_age, avg(annual_premium) AS avg_annual_premium, avg(vintage) AS avg_vintage
FROM ({unpivot_sql("banded", ["overall", *_DIMENSIONS], "dimension", "segment", "*")})
GROUP BY dimension, segment
"""

SEGMENT_PERFORMANCE = f"""
SELECT {_SEGMENT}, age_group, vehicle_age, vehicle_damage, previously_insured, count(*) AS customers,
    sum(response)::BIGINT AS responders, avg(response) AS response_rate,
    avg(response) / (SELECT nullif(avg(response), 0) FROM train_customers) AS lift_vs_overall,
    avg(annual_premium) AS avg_annual_premium, avg(vintage) AS avg_vintage
FROM {_REPORT_BANDED} GROUP BY 1, 2, 3, 4, 5 HAVING customers >= 100
"""

RESPONSE_BY_DIMENSION = f"""
WITH profiled AS {_PROFILED}
SELECT dimension, segment_value, count(*) AS customers, coalesce(sum(response), 0)::BIGINT AS responders,
    avg(response) AS response_rate
FROM ({unpivot_sql("profiled", [*_DIMENSIONS, "age_group", _SEGMENT], "dimension", "segment_value", "response")})
WHERE segment_value IS NOT NULL GROUP BY dimension, segment_value
"""

RESPONSE_BY_OPPORTUNITY = (
    f"SELECT * FROM ({RESPONSE_BY_DIMENSION}) WHERE dimension = '{_SEGMENT}'"
)

VALUE_SHARES = f"""
WITH profiled AS {_PROFILED}
SELECT column_name, level, count(*) AS customers,
    round_even(10000 * count(*) / sum(count(*)) OVER (PARTITION BY column_name), 0) / 10000 AS share
FROM ({unpivot_sql("profiled", ["response", _SEGMENT], "column_name", "level")})
WHERE level IS NOT NULL GROUP BY column_name, level
"""

PREMIUM_HISTOGRAM = """
WITH premiums AS (
    SELECT annual_premium AS premium, if(min(premium) OVER () = max(premium) OVER (), 0.5, 0) AS margin,
        min(premium) OVER () - margin AS lo, max(premium) OVER () + margin AS hi
    FROM train_customers WHERE isfinite(annual_premium)),
bins AS (SELECT lo, hi, unnest(range(1, 61)) AS bin_no FROM (SELECT DISTINCT lo, hi FROM premiums)),
counts AS (
    SELECT least(60, 1 + floor(60 * (premium - lo) / (hi - lo)))::BIGINT AS bin_no, count(*) AS found
    FROM premiums GROUP BY 1)
SELECT bin_no, lo + (bin_no - 1) * (hi - lo) / 60 AS bin_start, lo + bin_no * (hi - lo) / 60 AS bin_end,
    coalesce(found, 0) AS customers
FROM bins LEFT JOIN counts USING (bin_no)
"""
