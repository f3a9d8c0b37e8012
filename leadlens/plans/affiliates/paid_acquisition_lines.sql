-- uses: advertising_days
WITH weeks AS (
    SELECT business_date, if(count(*) OVER week = 7, 7, NULL) AS days, sum(spend) OVER week AS spend,
           sum(revenue) OVER week AS revenue, sum(profit) OVER week AS profit
    FROM advertising_days
    WINDOW week AS (ORDER BY business_date ROWS 6 PRECEDING)
)
SELECT business_date, unnest(['spend', 'revenue', 'profit', 'return_on_spend']) AS measure,
       unnest([spend / days, revenue / days, profit / days, if(days = 7, revenue / nullif(spend, 0), NULL)]) AS rolling_value
FROM weeks
