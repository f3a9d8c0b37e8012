-- uses: recent_pings
SELECT *, 100 * reached / nullif(pings, 0) AS reach_pct, 100 * sold / nullif(reached, 0) AS acceptance_pct,
       reached / nullif(applications, 0) AS reached_per_application
FROM (
    SELECT count(*) AS pings, count(DISTINCT business_date || lead_id) AS leads,
           count(DISTINCT business_date || application_id) AS applications,
           count(*) FILTER (is_reached AND NOT is_excluded) AS reached,
           count(*) FILTER (is_sold AND NOT is_excluded) AS sold,
           coalesce(sum(earned) FILTER (NOT is_excluded), 0) AS sold_value
    FROM recent_pings
)
