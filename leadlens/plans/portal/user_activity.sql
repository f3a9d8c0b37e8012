WITH users AS (
    SELECT username, count(*) FILTER (kind = 'signin') AS signins, count(*) FILTER (kind = 'view') AS views,
           max(at_utc) FILTER (kind = 'signin') AS last_signin, max(at_utc) FILTER (kind = 'view') AS last_seen,
           first(lower(user_agent) ORDER BY at_utc DESC, log_id DESC) FILTER (kind = 'signin') AS agent
    FROM portal_log
    WHERE at_utc >= '2026-04-17 04:00:00' AND username IS NOT NULL AND (kind = 'view' OR (kind = 'signin' AND ok))
    GROUP BY username
)
SELECT * EXCLUDE (agent), CASE WHEN signins > 0 THEN coalesce(nullif(concat_ws(' ',
    CASE WHEN agent LIKE '%edg/%' THEN 'Edge' WHEN agent LIKE '%chrome%' THEN 'Chrome'
         WHEN agent LIKE '%firefox%' THEN 'Firefox' WHEN agent LIKE '%safari%' THEN 'Safari' END,
    CASE WHEN agent LIKE '%iphone%' OR agent LIKE '%ipad%' THEN 'iOS' WHEN agent LIKE '%android%' THEN 'Android'
         WHEN agent LIKE '%mac os%' THEN 'Mac' WHEN agent LIKE '%windows%' THEN 'Windows'
         WHEN agent LIKE '%linux%' THEN 'Linux' END), ''), 'other') END AS device
FROM users
