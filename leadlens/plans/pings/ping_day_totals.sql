SELECT business_date, count(*) AS pings, count(DISTINCT lead_id) AS leads, count(DISTINCT application_id) AS applications
FROM pings
GROUP BY ALL
