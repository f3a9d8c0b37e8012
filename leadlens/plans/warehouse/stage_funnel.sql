-- uses: fact_stage
WITH counts AS (
    SELECT date_key, affiliate_id, stage_code, stage_label, funnel_order,
           count(DISTINCT application_id) AS applications, count(*) AS stage_events
    FROM fact_stage
    WHERE in_funnel
    GROUP BY ALL
)
SELECT c.*, r.applications AS stage1_applications, 100 * c.applications / nullif(r.applications, 0) AS pct_of_stage1
FROM counts c
LEFT JOIN counts r ON r.stage_code = 1 AND r.date_key IS NOT DISTINCT FROM c.date_key
                  AND r.affiliate_id IS NOT DISTINCT FROM c.affiliate_id
