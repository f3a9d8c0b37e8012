-- uses: judged_fetches
SELECT fetch_id, shard_id, kind, business_date, purpose, fetched_utc,
       CASE WHEN http_status IS NULL THEN 'no answer' WHEN http_status <> 200 THEN 'status ' || http_status
            WHEN payload IS NULL THEN 'no payload' ELSE 'unreadable payload' END AS reason,
       error_text
FROM judged_fetches
WHERE report IS NULL
