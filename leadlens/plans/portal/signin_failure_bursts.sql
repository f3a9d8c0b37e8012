SELECT log_id, ip_address, at_utc,
       count(*) OVER (PARTITION BY ip_address ORDER BY at_utc RANGE INTERVAL 900 SECOND PRECEDING) AS failures
FROM portal_log
WHERE kind = 'signin' AND NOT ok AND ip_address IS NOT NULL
QUALIFY failures >= 10
