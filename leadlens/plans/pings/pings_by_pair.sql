-- uses: ping_log
SELECT business_date, affiliate_id, lender_id, status_code, count(*) AS pings, sum(cost) AS cost FROM ping_log GROUP BY ALL
