-- uses: pivot_attribution, dated_applications, ping_log
WITH offers AS (SELECT application_id, bool_or(is_reached) AS got_through, sum(earned) AS earned FROM ping_log GROUP BY ALL)
SELECT coalesce(nullif(lower(trim(utm_source, ' ')), ''), '(none)') AS utm_source,
       coalesce(nullif(lower(trim(utm_campaign, ' ')), ''), '(none)') AS utm_campaign,
       count(*) AS applications, count(got_through) AS pinged, count(*) FILTER (got_through) AS reached,
       count(*) FILTER (accept_count > 0) AS sold, coalesce(sum(earned), 0) AS sold_value,
       avg(earned) AS value_per_pinged, avg(monthly_income) AS avg_income
FROM dated_applications LEFT JOIN pivot_attribution USING (application_id) LEFT JOIN offers USING (application_id)
GROUP BY 1, 2
