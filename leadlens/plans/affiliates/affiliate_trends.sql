-- uses: affiliate_measures
WITH sums AS (
    SELECT source, affiliate_id, measure, applies, leads, sum(x)::DOUBLE / nullif(sum(n), 0) AS p,
           sum(if(age <= 7, x, 0))::DOUBLE AS x1, sum(if(age <= 7, n, 0)) FILTER (applies) AS n1,
           sum(if(age > 7, x, 0))::DOUBLE AS x2, sum(if(age > 7, n, 0)) FILTER (applies) AS n2
    FROM affiliate_measures
    WHERE leads > 0
    GROUP BY 1, 2, 3, 4, 5
)
SELECT source, affiliate_id, measure, applies, leads, x1 / nullif(n1, 0) AS current_rate,
       x2 / nullif(n2, 0) AS baseline_rate, (current_rate - baseline_rate) / nullif(baseline_rate, 0) AS rel_change,
       n1 >= 50 AND n2 >= 50 AS enough,
       CASE WHEN NOT applies THEN NULL
            WHEN NOT enough OR rel_change IS NULL THEN false
            WHEN measure = 'earnings_per_lead' THEN rel_change <= -0.15
            WHEN p > 0 AND p < 1
                THEN rel_change <= -0.10 AND (current_rate - baseline_rate) / sqrt(p * (1 - p) * (1 / n1 + 1 / n2)) <= -2
            ELSE false END AS flag,
       leads >= 100 AS drawable
FROM sums
