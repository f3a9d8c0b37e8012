WITH staged(target, load_mode, status, n, columns_staged, mark) AS (
    SELECT 'leads', 'snapshot', 'ok', count(*), 4, NULL FROM leads
    UNION ALL SELECT 'applications', 'snapshot', 'ok', count(*), 19, NULL FROM applications
    UNION ALL SELECT 'accepts', 'snapshot', 'ok', count(*), 6, NULL FROM accepts
    UNION ALL SELECT 'affiliates', 'snapshot', 'ok', count(*), 12, NULL FROM affiliates
    UNION ALL SELECT 'lender_tiers', 'snapshot', 'ok', count(*), 8, NULL FROM lender_tiers
    UNION ALL SELECT 'stage_events', 'incremental', 'ok', count(*), 5, coalesce(max(event_id), -1)
              FROM stage_events WHERE event_id > -1
)
SELECT 1 AS run_no, target, load_mode, status, n AS rows_copied, n AS rows_staged, columns_staged, mark FROM staged
