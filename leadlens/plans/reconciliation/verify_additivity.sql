-- uses: stated_totals
WITH days AS (SELECT shard_id, t.* FROM stated_totals t JOIN report_fetches USING (fetch_id) WHERE feed = 'tiers'),
ratios AS (
    SELECT r.fetch_id, r.shard_id, r.business_date AS first_date, r.end_date AS last_date, count(d.fetch_id)::INT AS days_found,
           coalesce(sum(sent), 0) / nullif(try_cast(any_value(report) ->> 'TotalSent' AS DOUBLE), 0) AS sent_ratio,
           coalesce(sum(accepted), 0) / nullif(try_cast(any_value(report) ->> 'TotalAccepted' AS DOUBLE), 0) AS accepted_ratio,
           coalesce(sum(revenue), 0) / nullif(try_cast(any_value(report) ->> 'TotalRevenue' AS DOUBLE), 0) AS revenue_ratio
    FROM judged_fetches r
    LEFT JOIN days d ON d.shard_id = r.shard_id AND d.business_date BETWEEN r.business_date AND r.end_date
    WHERE r.purpose = 'range' AND r.kind = 'tiers' AND report IS NOT NULL
    GROUP BY 1, 2, 3, 4
)
SELECT *, if(least(sent_ratio, accepted_ratio, revenue_ratio) >= 0.97
             AND greatest(sent_ratio, accepted_ratio, revenue_ratio) <= 1.03, 'match', 'mismatch') AS verdict
FROM ratios
