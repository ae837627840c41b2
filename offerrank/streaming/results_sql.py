"""DuckDB reference queries for the streaming jobs' results once all input has been processed."""

from offerrank.plans.shared_sql import CONTACTS, RANKED_CUSTOMERS
from offerrank.plans.uploads_sql import DATA_LINES, UPLOADED_FILES

LATEST_OUTCOMES = """
SELECT id, response, contacted_at, received_at, count(*) OVER (PARTITION BY id) AS deliveries
FROM campaign_responses WHERE response IN (0, 1)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC, response DESC, contacted_at DESC NULLS LAST) = 1
"""

DAILY_RESPONSE = f"""
SELECT contact_day, coalesce(best_decile, 0) AS propensity_decile, count(*) AS contacts,
    sum(outcome)::BIGINT AS responders, avg(outcome) AS response_rate
FROM {CONTACTS}
LEFT JOIN (SELECT id, min(propensity_decile) AS best_decile FROM {RANKED_CUSTOMERS} GROUP BY id) USING (id)
GROUP BY 1, 2
"""

DAILY_UPLOAD_QUALITY = f"""
SELECT make_timestamp(epoch_us(uploaded_at))::DATE AS upload_day, count(DISTINCT upload_id) AS files,
    count(DISTINCT upload_id) FILTER (NOT usable) AS refused_files,
    count(*) FILTER (accepted) AS accepted_lines, count(*) FILTER (NOT accepted) AS rejected_lines
FROM {UPLOADED_FILES} LEFT JOIN (SELECT upload_id, accepted FROM {DATA_LINES}) USING (upload_id)
GROUP BY 1
"""
