"""DuckDB SQL fragments shared by the reference queries, implemented independently of the Spark code."""

LABELLED = "(SELECT * FROM train_customers WHERE response IN (0, 1))"

VALID_SCORE = "NOT isnan(propensity_score) AND propensity_score BETWEEN 0 AND 1"

PREMIUM = "if(isnan(annual_premium), NULL, annual_premium)"

NAN_AS_NULL = f"""REPLACE ({PREMIUM} AS annual_premium, if(isnan(region_code), NULL, region_code) AS region_code,
    if(isnan(policy_sales_channel), NULL, policy_sales_channel) AS policy_sales_channel)"""

BANDS = """
    CASE WHEN age IS NULL OR age <= 0 THEN 'nan' WHEN age <= 25 THEN '18-25' WHEN age <= 35 THEN '26-35'
         WHEN age <= 45 THEN '36-45' WHEN age <= 55 THEN '46-55' WHEN age <= 65 THEN '56-65'
         ELSE '66+' END AS age_group,
    CASE WHEN annual_premium IS NULL OR isnan(annual_premium) THEN 'nan' WHEN annual_premium <= 20000 THEN 'Low'
         WHEN annual_premium <= 35000 THEN 'Core' WHEN annual_premium <= 50000 THEN 'Upper Core'
         WHEN annual_premium <= 75000 THEN 'High' ELSE 'Premium' END AS premium_band,
    CASE WHEN vintage IS NULL THEN 'nan' WHEN vintage <= 60 THEN '0-60d' WHEN vintage <= 120 THEN '61-120d'
         WHEN vintage <= 180 THEN '121-180d' WHEN vintage <= 240 THEN '181-240d' ELSE '241d+' END AS vintage_band"""

RISK_SEGMENT = """
    CASE previously_insured
        WHEN 0 THEN CASE WHEN vehicle_damage = 'Yes' THEN 'Protection Gap with Damage History'
                         WHEN vehicle_age IN ('1-2 Year', '> 2 Years') THEN 'Uninsured Multi-Year Vehicle'
                         ELSE 'Uninsured Prospect' END
        WHEN 1 THEN if(vehicle_damage = 'Yes', 'Standard Relationship', 'Existing Vehicle Cover Signal')
        ELSE 'Standard Relationship' END AS customer_risk_segment"""

OPPORTUNITY_SEGMENT = """
    if(previously_insured = 0,
       if(vehicle_damage = 'Yes', if(age BETWEEN 30 AND 60, 'Priority', 'High'), 'Nurture'),
       if(vehicle_damage = 'Yes', 'Monitor', 'Low')) AS cross_sell_opportunity_segment"""

PROFILE = f"{BANDS}, {RISK_SEGMENT}, {OPPORTUNITY_SEGMENT}"

DECILE_FROM_RANK = "if(n = 1, 1, greatest(1, ceil(10 * (score_rank - 1) / (n - 1))))::BIGINT AS propensity_decile"

RECOMMENDATION = """
    CASE WHEN propensity_decile = 1 THEN 'Highest priority campaign'
         WHEN propensity_decile IN (2, 3) THEN 'Scaled priority outreach'
         WHEN propensity_decile IN (4, 5) THEN 'Nurture / test campaign'
         ELSE 'Low priority holdout' END AS targeting_recommendation"""

RANKED_CUSTOMERS = f"""(
    SELECT *, {PROFILE}, {DECILE_FROM_RANK}, {RECOMMENDATION},
        ['Top 10%', 'Top 30%', 'Middle', 'Lower'][least(4, propensity_decile // 2 + 1)] AS campaign_band
    FROM (SELECT *, row_number() OVER (ORDER BY propensity_score DESC, id) AS score_rank, count(*) OVER () AS n
          FROM scored_customers WHERE {VALID_SCORE}))"""

CONTACTS = """(
    SELECT id, contacted_at, make_timestamp(epoch_us(contacted_at))::DATE AS contact_day, response AS outcome
    FROM campaign_responses WHERE response IN (0, 1) AND contacted_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, contacted_at ORDER BY received_at DESC, response DESC) = 1)"""


def code_to_string_sql(column: str) -> str:
    """Format a numeric code as an integer string. ``printf`` rounds half to even, and '-0' is normalized to '0'."""
    return f"if(isfinite({column}), regexp_replace(printf('%.0f', {column}), '^-0$', '0'), NULL)"


def unpivot_sql(
    table: str,
    columns: list[str],
    name_column: str,
    value_column: str,
    extra_columns: str = "",
) -> str:
    """Unpivot ``columns`` of ``table`` into name/value rows, casting values to text and keeping ``extra_columns``."""
    return " UNION ALL ".join(
        f"SELECT '{column}' AS {name_column}, {column}::VARCHAR AS {value_column}, {extra_columns} FROM {table}"
        for column in columns
    )
