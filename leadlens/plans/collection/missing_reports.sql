-- uses: judged_fetches
SELECT *, DATE '2026-09-14' + unnest(range(30))::INT AS business_date
FROM (
    SELECT shard_id, unnest(['tiers', 'affiliates', 'internal_affiliates']) AS kind
    FROM (SELECT DISTINCT shard_id FROM report_fetches)
)
EXCEPT
SELECT shard_id, kind, business_date FROM judged_fetches WHERE purpose = 'daily' AND report IS NOT NULL
