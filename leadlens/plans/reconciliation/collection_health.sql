-- uses: judged_fetches
WITH tried AS (
    SELECT shard_id, kind, business_date, count(report) > 0 AS ok FROM judged_fetches WHERE purpose = 'daily' GROUP BY ALL
), wanted AS (
    SELECT *, DATE '2026-09-14' + unnest(range(30))::INT AS business_date, true AS is_wanted
    FROM (
        SELECT shard_id, unnest(['tiers', 'affiliates', 'internal_affiliates']) AS kind
        FROM (SELECT DISTINCT shard_id FROM report_fetches)
    )
)
SELECT shard_id, kind, max(business_date) FILTER (ok) AS latest_ok, (count(*) FILTER (ok AND is_wanted))::INT AS ok_days,
       30 - ok_days AS missing_days, max(business_date) FILTER (is_wanted AND ok IS NOT TRUE) AS newest_missing,
       (count(*) FILTER (NOT ok AND business_date >= '2026-10-07'))::INT AS failed_last_7,
       latest_ok IS NULL OR latest_ok < '2026-10-13' AS stale,
       CASE WHEN missing_days > 2 THEN 'fail' WHEN missing_days > 0 OR stale OR failed_last_7 > 0 THEN 'warn'
            ELSE 'ok' END AS grade
FROM wanted FULL JOIN tried USING (shard_id, kind, business_date)
GROUP BY shard_id, kind
