-- uses: ping_log
WITH marks AS (
    SELECT business_date, left(max(created_local), 16) AS as_of FROM ping_log WHERE local_hour IS NOT NULL GROUP BY ALL
)
SELECT business_date, local_hour, affiliate_id, lender_id, tier_id, count(*) FILTER (is_reached) AS reached,
       count(*) FILTER (is_sold) AS sold, sum(earned) AS sold_value, count(*) FILTER (status_code = 0) AS filtered, as_of
FROM ping_log JOIN marks USING (business_date)
WHERE local_hour IS NOT NULL AND status_code BETWEEN 0 AND 3
GROUP BY ALL
