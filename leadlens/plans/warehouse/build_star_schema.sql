-- uses: dim_lead, fact_accept, application_funnel, stage_funnel, daily_performance
SELECT 'dim_lead' AS model_table, count(*) AS row_count, min(date_key) AS first_date_key, max(date_key) AS last_date_key
FROM dim_lead
UNION ALL SELECT 'dim_affiliate', count(*), NULL, NULL FROM affiliates
UNION ALL SELECT 'dim_lender', count(DISTINCT lender_id), NULL, NULL FROM lender_tiers
UNION ALL SELECT 'dim_stage', count(*), NULL, NULL FROM stage_list
UNION ALL SELECT 'dim_date', DATE '2033-01-01' - DATE '2021-01-01', 20210101, 20321231
UNION ALL SELECT 'fact_accept', count(*), min(date_key), max(date_key) FROM fact_accept
UNION ALL SELECT 'fact_application', count(*), min(date_key), max(date_key) FROM dated_applications
UNION ALL SELECT 'fact_stage', count(*), min(date_key), max(date_key) FROM fact_stage
UNION ALL SELECT 'application_funnel', count(*), min(date_key), max(date_key) FROM application_funnel
UNION ALL SELECT 'stage_funnel', count(*), min(date_key), max(date_key) FROM stage_funnel
UNION ALL SELECT 'daily_performance', count(*), min(date_key), max(date_key) FROM daily_performance
