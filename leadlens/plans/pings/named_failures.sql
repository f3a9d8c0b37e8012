-- Dated filter failures under one name, whether logged as a code or as a message.
WITH listed AS (
    SELECT tier_id, f.filter_code, min(f.message) AS listed_message
    FROM (SELECT tier_id, unnest(filters) AS f FROM lender_tiers)
    GROUP BY ALL
)
SELECT application_id, lender_id, tier_id, timezone('Australia/Sydney', timezone('UTC', created_utc))::DATE AS local_date,
       coalesce(nullif(trim(listed_message, ' '), ''), nullif(trim(message, ' '), ''), 'unknown') AS filter_name
FROM failed_filters LEFT JOIN listed USING (tier_id, filter_code)
WHERE created_utc IS NOT NULL
