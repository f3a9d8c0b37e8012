SELECT lower(rtrim(field_name, ' ')) AS field_name, count(*) AS rows_held, count(DISTINCT affiliate_id) AS affiliates,
       min(created_utc)::DATE AS first_seen, max(created_utc)::DATE AS last_seen,
       100 * count(*) / sum(count(*)) OVER () AS pct_of_rows
FROM custom_values
GROUP BY 1
