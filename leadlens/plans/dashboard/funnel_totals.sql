-- uses: shown_days, first_events, stage_list
WITH seen AS (
    SELECT DISTINCT local_date, affiliate_id, stage_code, funnel_order, application_id
    FROM first_events JOIN shown_days USING (local_date) JOIN stage_list USING (stage_code)
    WHERE in_funnel AND application_id IS NOT NULL
), own AS (SELECT affiliate_id, stage_code, funnel_order, count(*) AS applications FROM seen GROUP BY ALL)
SELECT 'affiliate' AS scope, o.*, 100 * o.applications / r.applications AS pct_of_received
FROM own o LEFT JOIN own r ON r.stage_code = 1 AND r.affiliate_id IS NOT DISTINCT FROM o.affiliate_id
UNION ALL
SELECT 'all', NULL, stage_code, funnel_order, count(*), NULL FROM seen GROUP BY stage_code, funnel_order
