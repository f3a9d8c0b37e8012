-- uses: recent_affiliate_rows
WITH steps AS (
    SELECT source, business_date, affiliate_id, max(affiliate_name) OVER (PARTITION BY affiliate_id) AS report_name,
           unnest([1, 3, 7, 8, 10, 13]) AS stage_code,
           unnest([received, accepted_tc, bs_extracted, submitted, sold, decline]) AS n
    FROM recent_affiliate_rows
    WHERE affiliate_id IS NOT NULL AND received > 0
)
SELECT source, business_date, affiliate_id, stage_code, sum(n)::BIGINT AS applications,
       coalesce(nullif(name, ''), report_name) AS affiliate_name
FROM steps LEFT JOIN affiliates USING (affiliate_id)
GROUP BY ALL
HAVING sum(n) <> 0
