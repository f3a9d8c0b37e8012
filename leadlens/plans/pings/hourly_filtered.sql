-- uses: ping_log
SELECT business_date, local_hour, affiliate_id, lender_id, count(*) AS filtered
FROM ping_log
WHERE local_hour IS NOT NULL AND status_code = 0
GROUP BY ALL
