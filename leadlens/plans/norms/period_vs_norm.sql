-- uses: compared_hours
WITH hours AS (SELECT * FROM compared_hours WHERE ladder = 'period' AND target_date BETWEEN '2026-09-14' AND '2026-10-13'),
entities AS (
    SELECT scope, entity_id FROM hours GROUP BY ALL HAVING sum(sold) > 0 OR sum(leads) FILTER (side = 'day') > 0
    UNION SELECT 'total', NULL
), grid AS (
    SELECT *, DATE '2026-09-14' + unnest(range(30))::INT AS business_date
    FROM (SELECT *, unnest(['day', 'norm']) AS side FROM entities WHERE scope <> 'tier')
)
SELECT g.*, coalesce(sum(leads * weight), 0) AS leads, coalesce(sum(sold_leads * weight), 0) AS sold_leads,
       coalesce(sum(sold * weight), 0) AS sold, coalesce(sum(sold_value * weight), 0) AS sold_value,
       coalesce(sum(reached * weight), 0) AS reached, coalesce(sum(offered * weight), 0) AS offered
FROM grid g
LEFT JOIN hours h ON h.scope = g.scope AND h.entity_id IS NOT DISTINCT FROM g.entity_id AND h.side = g.side
                 AND h.target_date = g.business_date
GROUP BY ALL
