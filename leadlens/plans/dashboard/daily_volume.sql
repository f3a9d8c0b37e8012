-- uses: shown_days, dated_accepts
WITH applied AS (SELECT local_date, count(*) AS n FROM dated_applications GROUP BY ALL),
accepted AS (
    SELECT local_date, count(DISTINCT (affiliate_id, application_id)) FILTER (application_id IS NOT NULL) AS n
    FROM dated_accepts
    GROUP BY ALL
)
SELECT local_date, coalesce(a.n, 0) AS applications, coalesce(s.n, 0) AS sold, 100 * sold / a.n AS sold_rate_pct
FROM shown_days LEFT JOIN applied a USING (local_date) LEFT JOIN accepted s USING (local_date)
WHERE a.n IS NOT NULL OR s.n IS NOT NULL
