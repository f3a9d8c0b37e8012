-- uses: pair_days
WITH sums AS (
    SELECT affiliate_id, lender_id, sum(offered)::BIGINT AS offered, sum(passed)::BIGINT AS passed,
           sum(sold)::BIGINT AS sold, sum(sold_value) AS sold_value,
           sum(if(age <= 7, sold, 0)) AS x1, sum(if(age <= 7, passed, 0)) AS n1,
           sum(if(age > 7, sold, 0)) AS x2, sum(if(age > 7, passed, 0)) AS n2
    FROM pair_days
    GROUP BY ALL
), pooled AS (SELECT *, sold / nullif(passed, 0) AS p FROM sums)
SELECT affiliate_id, lender_id, offered, passed, sold, sold_value,
       sold / nullif(sum(sold) OVER (PARTITION BY affiliate_id), 0) AS share_of_affiliate,
       sold / nullif(sum(sold) OVER (PARTITION BY lender_id), 0) AS share_of_lender,
       x1 / nullif(n1, 0) AS current_rate, x2 / nullif(n2, 0) AS baseline_rate,
       (current_rate - baseline_rate) / nullif(baseline_rate, 0) AS rel_change, n1 >= 50 AND n2 >= 50 AS enough,
       CASE WHEN NOT enough OR rel_change IS NULL THEN NULL
            WHEN p > 0 AND p < 1 THEN (current_rate - baseline_rate) / sqrt(p * (1 - p) * (1 / n1 + 1 / n2))
            ELSE 0 END AS z_score,
       coalesce(rel_change <= -0.10 AND z_score <= -2, false) AS flag
FROM pooled
