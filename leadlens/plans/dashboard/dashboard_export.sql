-- uses: daily_applications, daily_accepts, first_events
SELECT local_date, affiliate_id, coalesce(max(applications), 0) AS applications, max(avg_loan) AS avg_loan,
       coalesce(max(applications_sold), 0) AS applications_sold, coalesce(max(accept_events), 0) AS accept_events,
       count(event_id) AS stage_events
FROM (
    SELECT * FROM daily_applications
    UNION ALL BY NAME SELECT * FROM daily_accepts
    UNION ALL BY NAME SELECT local_date, affiliate_id, event_id FROM first_events WHERE created_utc >= '2026-07-16 04:00:00'
)
GROUP BY ALL
