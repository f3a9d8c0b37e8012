-- uses: recent_pings
SELECT status_code, status_label, is_reached, count(*) AS pings, count(DISTINCT lender_id) AS lenders,
       sum(cost) AS cost, count(*) / sum(count(*)) OVER () AS share
FROM recent_pings
WHERE NOT is_excluded
GROUP BY 1, 2, 3
