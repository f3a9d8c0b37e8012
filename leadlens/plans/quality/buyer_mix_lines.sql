-- uses: buyer_purchases, adult_pool
WITH axis AS (
    SELECT business_date, row_number() OVER (ORDER BY business_date) AS point
    FROM (SELECT DISTINCT business_date FROM collect_quality_by_tier JOIN trend_period USING (business_date))
), counts AS (
    SELECT scope, buyer_id, metric, band, business_date, n FROM buyer_purchases
    UNION ALL SELECT 'pool', 0, metric, band, business_date, n FROM adult_pool
), weeks AS (
    SELECT scope, buyer_id, metric, band, point + later AS point, sum(n) AS n
    FROM (SELECT *, unnest(range(7)) AS later FROM counts JOIN axis USING (business_date))
    GROUP BY ALL
), shares AS (
    SELECT scope, buyer_id, metric, band, business_date,
           if(point >= 7, coalesce(n, 0) / sum(n) OVER (PARTITION BY scope, buyer_id, metric, point), NULL) AS share
    FROM (
        SELECT *, unnest((SELECT list(point) FROM axis)) AS point
        FROM (SELECT DISTINCT scope, buyer_id, metric, band FROM counts)
    ) JOIN axis USING (point) LEFT JOIN weeks USING (scope, buyer_id, metric, band, point)
)
SELECT b.*, p.share AS pool_share
FROM shares b LEFT JOIN (SELECT * FROM shares WHERE scope = 'pool') p USING (metric, band, business_date)
WHERE b.scope <> 'pool'
