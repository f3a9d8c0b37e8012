-- uses: ping_log, dated_accepts
WITH logged AS (SELECT DISTINCT application_id, tier_id, true AS in_log FROM ping_log WHERE is_sold),
recorded AS (
    SELECT application_id, coalesce(tier_id, 0) AS tier_id, true AS in_accepts,
           bool_and((local_date < (SELECT min(business_date) FROM pings)) IS TRUE) AS early
    FROM dated_accepts
    GROUP BY ALL
)
SELECT tier_id, count(*) FILTER (in_log AND in_accepts) AS matched, count(*) - count(in_accepts) AS ping_only,
       count(*) FILTER (in_log IS NULL AND NOT early) AS accept_only,
       count(*) FILTER (in_log IS NULL AND early) AS before_log, matched / nullif(count(*) - before_log, 0) AS match_rate
FROM logged FULL JOIN recorded USING (application_id, tier_id)
WHERE application_id IS NOT NULL
GROUP BY tier_id
