-- uses: named_failures
SELECT *, row_number() OVER (PARTITION BY tier_id ORDER BY last_week DESC, filter_name)::INT AS place
FROM (
    SELECT tier_id, filter_name, count(*) FILTER (local_date BETWEEN '2026-10-07' AND '2026-10-13') AS last_week,
           count(*) FILTER (local_date BETWEEN '2026-09-30' AND '2026-10-06') AS week_before,
           count(*) FILTER (local_date BETWEEN '2026-09-09' AND '2026-09-15') AS four_weeks_back
    FROM named_failures
    GROUP BY ALL
)
WHERE last_week + week_before + four_weeks_back > 0
