-- uses: first_events
SELECT application_id, max(created_utc) AS last_utc, count(*) AS stage_count,
       coalesce(string_agg(stage_code, ' -> ' ORDER BY created_utc NULLS FIRST, event_id), '') AS stage_path
FROM first_events
WHERE application_id IS NOT NULL
GROUP BY application_id
HAVING count(*) FILTER (created_utc >= '2026-10-12 04:00:00') > 2
ORDER BY last_utc DESC, application_id
LIMIT 20
