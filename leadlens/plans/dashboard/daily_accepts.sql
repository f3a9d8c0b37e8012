-- uses: dated_accepts
SELECT local_date, affiliate_id, count(DISTINCT application_id) AS applications_sold, count(*) AS accept_events
FROM dated_accepts
WHERE created_utc >= '2026-07-16 04:00:00'
GROUP BY ALL
