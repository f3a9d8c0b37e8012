-- Metric rows whose payload is one JSON object, with their result.
SELECT *, coalesce(nullif(j ->> 'Result', ''), 'unknown') AS result
FROM (
    SELECT *, CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{') THEN payload END::JSON AS j
    FROM lead_metrics
)
WHERE j IS NOT NULL
