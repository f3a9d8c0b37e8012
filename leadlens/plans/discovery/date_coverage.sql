WITH dates(table_name, column_name, day) AS (
    SELECT 'leads', unnest(['date_of_birth', 'created_utc']), unnest([date_of_birth, created_utc::DATE]) FROM leads
    UNION ALL SELECT 'applications', unnest(['created_utc', 'date_of_birth', 'move_in_date']),
                     unnest([created_utc::DATE, date_of_birth, move_in_date]) FROM applications
    UNION ALL SELECT 'accepts', 'created_utc', created_utc::DATE FROM accepts
    UNION ALL SELECT 'stage_events', unnest(['created_utc', 'loaded_utc']),
                     unnest([created_utc::DATE, loaded_utc::DATE]) FROM stage_events
    UNION ALL SELECT 'pings', 'business_date', business_date FROM pings
    UNION ALL SELECT 'lead_metrics', 'business_date', business_date FROM lead_metrics
    UNION ALL SELECT 'custom_values', 'created_utc', created_utc::DATE FROM custom_values
    UNION ALL SELECT 'failed_filters', 'created_utc', created_utc::DATE FROM failed_filters
    UNION ALL SELECT 'affiliates', unnest(['created_utc', 'modified_utc']),
                     unnest([created_utc::DATE, modified_utc::DATE]) FROM affiliates
)
SELECT table_name, column_name, year(day)::INT AS calendar_year, count(*) AS row_count, min(day)::VARCHAR AS first_date,
       max(day)::VARCHAR AS last_date, (min(min(day)) OVER whole)::VARCHAR AS column_first,
       (max(max(day)) OVER whole)::VARCHAR AS column_last
FROM dates
GROUP BY 1, 2, 3
WINDOW whole AS (PARTITION BY table_name, column_name)
