-- uses: first_events
WITH candidates AS (
    SELECT 'offer_stage' AS candidate, application_id, created_utc FROM first_events WHERE stage_code = 10
    UNION ALL SELECT 'accepts', application_id, created_utc FROM accepts
    UNION ALL SELECT 'applications', application_id, created_utc FROM applications
), wanted AS (
    SELECT unnest(['offer_stage', 'accepts', 'applications']) AS candidate, *
    FROM (VALUES ('utc', TIMESTAMP '2026-10-06 00:00:00'), ('utc_plus_10', TIMESTAMP '2026-10-05 14:00:00')) b(boundary, opens)
)
SELECT w.candidate, boundary, count(created_utc) AS row_count, count(DISTINCT application_id) AS applications
FROM wanted w
LEFT JOIN candidates c ON c.candidate = w.candidate AND created_utc >= opens AND created_utc < opens + INTERVAL 7 DAY
GROUP BY ALL
