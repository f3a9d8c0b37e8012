WITH ids AS (
    SELECT 'leads' AS table_name, COLUMNS('_id$')::VARCHAR FROM leads
    UNION ALL BY NAME SELECT 'applications' AS table_name, COLUMNS('_id$')::VARCHAR FROM applications
    UNION ALL BY NAME SELECT 'accepts' AS table_name, COLUMNS('_id$')::VARCHAR FROM accepts
    UNION ALL BY NAME SELECT 'stage_events' AS table_name, COLUMNS('_id$')::VARCHAR FROM stage_events
    UNION ALL BY NAME SELECT 'pings' AS table_name, COLUMNS('_id$')::VARCHAR FROM pings
    UNION ALL BY NAME SELECT 'affiliates' AS table_name, COLUMNS('_id$')::VARCHAR FROM affiliates
    UNION ALL BY NAME SELECT 'lender_tiers' AS table_name, COLUMNS('_id$')::VARCHAR FROM lender_tiers
), cells AS (UNPIVOT ids ON COLUMNS('_id$') INTO NAME column_name VALUE v),
id_columns AS (
    SELECT table_name, column_name, (SELECT count(*) FROM ids WHERE ids.table_name = c.table_name) AS table_rows,
           nullif(CASE column_name WHEN 'lead_id' THEN 'leads' WHEN 'application_id' THEN 'applications'
                       WHEN 'affiliate_id' THEN 'affiliates' WHEN 'tier_id' THEN 'lender_tiers' END, table_name) AS parent_table
    FROM information_schema.columns c
    WHERE ends_with(column_name, '_id')
      AND table_name IN ('leads', 'applications', 'accepts', 'stage_events', 'pings', 'affiliates', 'lender_tiers')
)
SELECT k.table_name, k.column_name, table_rows, count(c.v) AS filled_rows, count(DISTINCT c.v) AS distinct_values,
       distinct_values = table_rows AS is_key, parent_table,
       if(parent_table IS NULL, NULL, count(DISTINCT p.v)) AS values_in_parent,
       if(parent_table IS NULL, NULL, count(p.v)) AS rows_in_parent
FROM id_columns k
LEFT JOIN cells c ON c.table_name = k.table_name AND c.column_name = k.column_name
LEFT JOIN (SELECT DISTINCT * FROM cells) p ON p.table_name = k.parent_table AND p.column_name = k.column_name AND p.v = c.v
GROUP BY k.table_name, k.column_name, table_rows, parent_table
