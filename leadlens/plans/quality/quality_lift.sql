-- uses: collect_lead_quality
WITH counts AS (SELECT * FROM collect_lead_quality WHERE business_date BETWEEN '2026-09-14' AND '2026-10-13'),
commonest AS (SELECT result FROM counts GROUP BY result ORDER BY sum(n) DESC, result LIMIT 4),
cells AS (
    SELECT metric, band, chosen, sum(n)::BIGINT AS size, sum(if(result = chosen, n, 0)) AS hits
    FROM (SELECT *, unnest((SELECT list(result) FROM commonest)) AS chosen FROM counts)
    GROUP BY ALL
), overall AS (SELECT metric, chosen, sum(size) AS all_size, sum(hits) AS all_hits FROM cells GROUP BY ALL)
SELECT metric, band, chosen AS result, size < 10 AS suppressed, if(size >= 10, size, NULL) AS leads,
       100 * leads / all_size AS share_pct, 100 * hits / leads AS rate_pct,
       rate_pct - 100 * all_hits / all_size AS lift_points,
       CASE WHEN abs(lift_points) >= 10 THEN 'strong' WHEN abs(lift_points) >= 5 THEN 'marked'
            WHEN NOT suppressed THEN 'none' END AS mark
FROM cells JOIN overall USING (metric, chosen)
