-- uses: ping_log
SELECT business_date, local_hour, affiliate_id, count(*) AS leads, count(*) FILTER (ever_sold) AS sold_leads
FROM (
    SELECT *, bool_or(is_sold) OVER (PARTITION BY business_date, lead_id) AS ever_sold
    FROM ping_log
    WHERE local_hour IS NOT NULL AND lead_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY business_date, lead_id ORDER BY created_local, ping_id) = 1
)
GROUP BY ALL
