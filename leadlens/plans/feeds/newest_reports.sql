-- uses: judged_fetches
-- The newest good fetch for each purpose, shard, kind and day.
SELECT * FROM judged_fetches
WHERE report IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY purpose, shard_id, kind, business_date ORDER BY fetched_utc DESC, fetch_id DESC) = 1
