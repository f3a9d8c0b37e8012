-- uses: first_events
WITH placed AS (
    SELECT event_id, row_number() OVER (PARTITION BY application_id ORDER BY created_utc, event_id) AS place
    FROM first_events
    WHERE application_id IS NOT NULL AND created_utc >= '2026-09-14 04:00:00'
)
SELECT stage_code, count(*) AS events, count(DISTINCT application_id) AS applications,
       min(created_utc)::DATE AS first_seen, max(created_utc)::DATE AS last_seen,
       100 * count(*) / sum(count(*)) OVER () AS pct_of_events,
       count(DISTINCT affiliate_id) FILTER (created_utc >= '2026-09-14 04:00:00') AS recent_affiliates,
       count(place) AS placed_events, avg(place) AS avg_position, min(place) AS min_position, max(place) AS max_position
FROM first_events LEFT JOIN placed USING (event_id)
GROUP BY stage_code
