-- uses: first_events
SELECT local_date, affiliate_id, stage_code, count(DISTINCT application_id) AS applications, count(*) AS stage_events
FROM first_events
WHERE created_utc >= '2026-09-14 04:00:00'
GROUP BY ALL
