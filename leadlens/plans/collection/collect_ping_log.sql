-- uses: ping_log
SELECT business_date, lender_id, tier_id, status_code, count(*) AS pings,
       count(DISTINCT application_id) AS applications, sum(cost) AS cost
FROM ping_log
GROUP BY ALL
