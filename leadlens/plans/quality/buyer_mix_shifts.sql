-- uses: buyer_purchases
WITH bands AS (
    SELECT scope, buyer_id, metric, band, sum(if(age <= 7, n, 0)) AS x1, sum(if(age > 7, n, 0)) AS x2
    FROM buyer_purchases
    GROUP BY ALL
), metrics AS (SELECT scope, buyer_id, metric, sum(x1) AS n1, sum(x2) AS n2 FROM bands GROUP BY ALL),
pooled AS (SELECT *, (x1 + x2) / (n1 + n2) AS p FROM bands JOIN metrics USING (scope, buyer_id, metric))
SELECT scope, buyer_id, metric, band, x1 / nullif(n1, 0) AS current_share, x2 / nullif(n2, 0) AS baseline_share,
       (current_share - baseline_share) / nullif(baseline_share, 0) AS rel_change, n1 >= 50 AND n2 >= 50 AS enough,
       CASE WHEN NOT enough OR rel_change IS NULL THEN NULL
            WHEN p > 0 AND p < 1 THEN (current_share - baseline_share) / sqrt(p * (1 - p) * (1 / n1 + 1 / n2))
            ELSE 0 END AS z_score,
       if(abs(rel_change) >= 0.10 AND abs(z_score) >= 2, sign(z_score), 0)::INT AS shift
FROM pooled
