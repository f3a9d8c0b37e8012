-- uses: buyer_counts
-- Adults bought by each buyer whose best-covered metric shows at least twenty purchases.
WITH sold AS (SELECT * FROM buyer_counts WHERE result = 'Sold' AND NOT (metric = 'Age' AND band = '<18')),
sizes AS (
    SELECT scope, buyer_id, max(n)::BIGINT AS bought
    FROM (SELECT scope, buyer_id, metric, sum(n) AS n FROM sold GROUP BY ALL)
    GROUP BY ALL
)
SELECT * FROM sold JOIN sizes USING (scope, buyer_id) WHERE bought >= 20
