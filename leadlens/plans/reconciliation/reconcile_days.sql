-- uses: report_parts, ping_log
WITH figures AS (
    SELECT business_date, purpose || ' ' || feed || '_' || name AS figure, sum(v)::DOUBLE AS v
    FROM (
        SELECT *, unnest(['sent', 'accepted', 'received', 'sold', 'revenue']) AS name,
               unnest([sent, accepted, received, sold, revenue]) AS v
        FROM report_parts
        WHERE part = 'totals'
    )
    GROUP BY ALL
    UNION ALL
    SELECT business_date, 'both sources', sum(revenue) FROM report_parts
    WHERE part = 'totals' AND purpose = 'daily' AND feed IN ('external', 'internal')
    GROUP BY business_date
    HAVING count(DISTINCT feed) = 2
    UNION ALL
    SELECT business_date, unnest(['reached', 'kept sold', 'kept value', 'shown sold', 'shown value']),
           unnest([count(*) FILTER (is_reached), count(*) FILTER (is_sold AND NOT is_excluded),
                   sum(if(is_excluded, 0, earned)), count(*) FILTER (is_sold AND shown), sum(if(shown, earned, 0))])
    FROM (SELECT *, local_hour IS NOT NULL AND NOT is_test AND NOT is_excluded AS shown FROM ping_log)
    GROUP BY business_date
), checks(check_name, stored_figure, other_figure, restated) AS (
    SELECT name, 'daily ' || name, 'recheck ' || name, true
    FROM unnest(['tiers_sent', 'tiers_accepted', 'tiers_revenue', 'external_received', 'external_sold',
                 'external_revenue', 'internal_received', 'internal_sold', 'internal_revenue']) n(name)
    UNION ALL VALUES ('revenue_across', 'daily tiers_revenue', 'both sources', false),
                     ('sent_reached', 'daily tiers_sent', 'reached', false),
                     ('hourly_sold', 'shown sold', 'kept sold', false), ('hourly_value', 'shown value', 'kept value', false)
), graded AS (
    SELECT c.business_date, check_name, s.v AS stored, o.v AS other,
           CASE WHEN s.v = o.v THEN 0 WHEN s.v <> o.v THEN abs(s.v - o.v) / greatest(abs(s.v), abs(o.v)) END AS gap,
           CASE WHEN (restated AND s.v IS NULL) OR gap > if(restated, 0.03, 0.05) THEN 3
                WHEN gap IS NULL OR gap > if(restated, 0.005, 0.01) THEN 2 ELSE 1 END AS severity
    FROM (SELECT *, DATE '2026-10-07' + unnest(range(7))::INT AS business_date FROM checks) c
    LEFT JOIN figures s ON s.business_date = c.business_date AND s.figure = stored_figure
    LEFT JOIN figures o ON o.business_date = c.business_date AND o.figure = other_figure
)
SELECT * EXCLUDE (severity), ['ok', 'warn', 'fail'][severity] AS grade,
       ['ok', 'warn', 'fail'][max(severity) OVER (PARTITION BY business_date)] AS day_grade
FROM graded
