-- The non-null values of every column of the tables that can hold personal data.
SELECT *, replace(lower(column_name), '_', '') AS bare_name
FROM (
    UNPIVOT (
        SELECT 'leads' AS table_name, count(*) AS table_rows, count(COLUMNS(*)) FROM leads
        UNION ALL BY NAME SELECT 'applications' AS table_name, count(*) AS table_rows, count(COLUMNS(*)) FROM applications
        UNION ALL BY NAME SELECT 'accepts' AS table_name, count(*) AS table_rows, count(COLUMNS(*)) FROM accepts
        UNION ALL BY NAME SELECT 'affiliates' AS table_name, count(*) AS table_rows, count(COLUMNS(*)) FROM affiliates
        UNION ALL BY NAME SELECT 'lender_tiers' AS table_name, count(*) AS table_rows, count(COLUMNS(*)) FROM lender_tiers
        UNION ALL BY NAME SELECT 'portal_log' AS table_name, count(*) AS table_rows, count(COLUMNS(*)) FROM portal_log
    ) ON COLUMNS(* EXCLUDE (table_name, table_rows)) INTO NAME column_name VALUE filled_rows
)
