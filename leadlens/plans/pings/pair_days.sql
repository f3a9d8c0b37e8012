-- uses: ping_log, trend_period
-- Real traffic per pair and day; `age` is 1 on the latest day that any pair has.
SELECT affiliate_id, lender_id, business_date, count(*) AS offered, count(*) FILTER (is_reached) AS passed,
       count(*) FILTER (is_sold) AS sold, sum(earned) AS sold_value, dense_rank() OVER (ORDER BY business_date DESC) AS age
FROM ping_log JOIN trend_period USING (business_date)
WHERE NOT is_test AND NOT is_excluded
GROUP BY 1, 2, 3
