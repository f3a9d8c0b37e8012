-- uses: compared_hours
WITH hours AS (
    SELECT * FROM compared_hours
    WHERE ladder = 'hourly' AND target_date = '2026-10-14' AND EXISTS (SELECT 1 FROM affiliates)
      AND affiliate_id NOT IN (SELECT affiliate_id FROM affiliates WHERE is_internal)
), entities AS (
    SELECT scope, entity_id FROM hours
    GROUP BY scope, entity_id
    HAVING sum(sold) > 0 OR sum(leads) FILTER (side = 'day') > 0
    QUALIFY scope <> 'tier' OR row_number() OVER (
        PARTITION BY scope ORDER BY sum(if(side = 'day', sold, 0)) DESC, sum(sold) DESC, entity_id) <= 24
    UNION SELECT 'total', NULL
), grid AS (SELECT *, unnest(range(24))::INT AS local_hour FROM (SELECT *, unnest(['day', 'norm']) AS side FROM entities))
SELECT g.*, coalesce(sum(leads * weight), 0) AS leads, coalesce(sum(sold_leads * weight), 0) AS sold_leads,
       coalesce(sum(sold * weight), 0) AS sold, coalesce(sum(sold_value * weight), 0) AS sold_value,
       coalesce(sum(reached * weight), 0) AS reached, coalesce(sum(offered * weight), 0) AS offered
FROM grid g
LEFT JOIN hours h ON h.scope = g.scope AND h.entity_id IS NOT DISTINCT FROM g.entity_id AND h.side = g.side
                 AND h.local_hour = g.local_hour
GROUP BY ALL
