-- uses: judged_fetches
WITH fresh AS (
    SELECT shard_id, kind, purpose, fetch_id, business_date, end_date, fetched_utc,
           coalesce(TRY_CAST(report ->> 'TotalRevenue' AS DECIMAL(20, 6)), 0) AS revenue
    FROM judged_fetches
    WHERE report IS NOT NULL AND fetched_utc >= TIMESTAMP '2026-10-14 04:00' - INTERVAL 36 HOUR
    QUALIFY row_number() OVER (PARTITION BY shard_id, kind, purpose ORDER BY fetched_utc DESC, fetch_id DESC) = 1
)
SELECT * FROM (SELECT DISTINCT shard_id, kind, purpose FROM report_fetches)
LEFT JOIN fresh USING (shard_id, kind, purpose)
