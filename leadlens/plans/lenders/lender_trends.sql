-- uses: lender_measures
WITH sums AS (
    SELECT lender_id, measure, sum(revenue) AS revenue, sum(x) / nullif(sum(n), 0) AS p,
           sum(if(age <= 7, x, 0)) AS x1, sum(if(age <= 7, n, 0)) AS n1,
           sum(if(age > 7, x, 0)) AS x2, sum(if(age > 7, n, 0)) AS n2
    FROM lender_measures
    WHERE offered > 0
    GROUP BY ALL
)
SELECT lender_id, measure, x1 / nullif(n1, 0) AS current_rate, x2 / nullif(n2, 0) AS baseline_rate,
       (current_rate - baseline_rate) / nullif(baseline_rate, 0) AS rel_change, n1 >= 50 AND n2 >= 50 AS enough,
       CASE WHEN NOT enough OR rel_change IS NULL THEN NULL
            WHEN p > 0 AND p < 1 THEN (current_rate - baseline_rate) / sqrt(p * (1 - p) * (1 / n1 + 1 / n2))
            ELSE 0 END AS z_score,
       coalesce(rel_change <= -0.10 AND z_score <= -2, false) AS flag, n1 + n2 >= 100 AS drawable, revenue
FROM sums
