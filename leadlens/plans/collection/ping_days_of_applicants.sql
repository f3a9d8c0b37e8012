SELECT m.business_date, p.business_date AS ping_date, count(DISTINCT application_id) AS applications,
       (p.business_date - m.business_date)::INT AS days_later
FROM lead_metrics m JOIN pings p USING (application_id)
GROUP BY m.business_date, p.business_date
