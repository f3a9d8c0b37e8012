-- uses: pair_days
WITH grid AS (
    SELECT *, unnest((SELECT list(DISTINCT business_date) FROM pair_days)) AS business_date
    FROM (SELECT DISTINCT affiliate_id, lender_id FROM pair_days)
), filled AS (
    SELECT affiliate_id, lender_id, business_date, coalesce(offered, 0) AS offered, coalesce(passed, 0) AS passed,
           coalesce(sold, 0) AS sold, coalesce(sold_value, 0) AS sold_value
    FROM grid LEFT JOIN pair_days USING (affiliate_id, lender_id, business_date)
)
SELECT *, CASE WHEN count(*) OVER week = 7 THEN sum(sold) OVER week / 7 END AS bought_per_day,
       CASE WHEN count(*) OVER week = 7 THEN sum(sold) OVER week / nullif(sum(passed) OVER week, 0) END AS acceptance
FROM filled
WINDOW week AS (PARTITION BY affiliate_id, lender_id ORDER BY business_date ROWS 6 PRECEDING)
