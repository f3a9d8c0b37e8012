-- uses: listed_tier_rows
WITH spread AS (
    SELECT *, business_date - week_start BETWEEN 0 AND 6 AS inside
    FROM (SELECT *, DATE '2026-09-16' + unnest([0, 7, 14, 21]) AS week_start FROM listed_tier_rows)
    WHERE business_date BETWEEN '2026-09-16' AND '2026-10-13'
)
SELECT lender_id, week_start, sum(if(inside, processed, 0))::BIGINT AS offered, sum(if(inside, sent, 0))::BIGINT AS passed,
       sum(if(inside, accepted, 0))::BIGINT AS bought, sum(if(inside, s.revenue, 0)) AS revenue,
       sum(s.revenue * if(business_date >= '2026-10-07', 3, -1))::DOUBLE / 3 AS revenue_gap,
       revenue_gap / nullif(sum(if(business_date < '2026-10-07', s.revenue, 0))::DOUBLE / 3, 0) AS revenue_change
FROM spread s
GROUP BY lender_id, week_start
