-- uses: advertising_days
WITH measures AS (
    SELECT measure, sum(v) AS window_value, avg(v) FILTER (age <= 7) AS current_value,
           avg(v) FILTER (age > 7) AS baseline_value, count(*) AS days
    FROM (UNPIVOT advertising_days ON spend, revenue, profit INTO NAME measure VALUE v)
    GROUP BY measure
    UNION ALL
    SELECT 'return_on_spend', sum(revenue) / nullif(sum(spend), 0),
           sum(revenue) FILTER (age <= 7) / nullif(sum(spend) FILTER (age <= 7), 0),
           sum(revenue) FILTER (age > 7) / nullif(sum(spend) FILTER (age > 7), 0), count(*)
    FROM advertising_days
    HAVING count(*) > 0
)
SELECT measure, window_value, current_value, baseline_value,
       (current_value - baseline_value) / nullif(abs(baseline_value), 0) AS rel_change,
       coalesce(rel_change <= -0.15, false) AS flag, days::INT AS days
FROM measures
