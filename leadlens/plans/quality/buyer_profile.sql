-- uses: buyer_purchases, adult_pool, owned_tier_rows
WITH own AS (SELECT scope, buyer_id, bought, metric, band, sum(n)::BIGINT AS n FROM buyer_purchases GROUP BY ALL),
pool AS (
    SELECT metric, band, sum(n) AS pool, sum(sum(n)) OVER (PARTITION BY metric) AS whole FROM adult_pool GROUP BY 1, 2
), grid AS (
    SELECT scope, buyer_id, bought, metric, band FROM own
    UNION
    SELECT *, unnest((SELECT list({metric: metric, band: band}) FROM pool), recursive := true)
    FROM (SELECT DISTINCT scope, buyer_id, bought FROM own)
), paid AS (
    SELECT scope, if(scope = 'tier', tier_id, owner_id) AS buyer_id, sum(revenue) AS revenue, sum(accepted) AS accepted
    FROM (SELECT *, unnest(['tier', 'lender']) AS scope FROM owned_tier_rows JOIN trend_period USING (business_date))
    GROUP BY ALL
)
SELECT scope, buyer_id, metric, band, coalesce(own.n, 0) AS n,
       coalesce(own.n / sum(own.n) OVER (PARTITION BY scope, buyer_id, metric), 0) AS share,
       coalesce(pool / whole, 0) AS pool_share, 100 * share / nullif(pool_share, 0) AS buy_index,
       coalesce(own.n, 0) / pool AS take, bought, coalesce(paid.revenue, 0) AS revenue,
       coalesce(paid.revenue::DOUBLE / nullif(accepted, 0), 0) AS avg_price
FROM grid
LEFT JOIN own USING (scope, buyer_id, bought, metric, band)
LEFT JOIN pool USING (metric, band)
LEFT JOIN paid USING (scope, buyer_id)
