-- uses: recent_pings
WITH sums AS (
    SELECT lender_id, tier_id, count(*) AS pings, count(*) FILTER (is_reached) AS reached,
           count(*) FILTER (is_sold) AS sold, count(*) FILTER (status_code = 2) AS declined, sum(earned) AS sold_value
    FROM recent_pings
    WHERE NOT is_excluded
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY reached DESC, s.lender_id, tier_id)::INT AS place, s.lender_id, tier_id,
       coalesce(nullif(name, ''), nullif(display_name, ''), 'tier ' || tier_id) AS tier_name,
       coalesce(nullif(lender_name, ''), 'lender ' || s.lender_id) AS lender_name,
       coalesce(name <> '' OR display_name <> '', false) AS resolved,
       pings, reached, sold, declined, sold_value, sold / reached AS acceptance
FROM sums s LEFT JOIN lender_tiers USING (tier_id)
WHERE reached > 0
QUALIFY place <= 40
