-- Pings with missing numbers read as 0, and their hour where they have one.
SELECT *, status_code IN (1, 2, 3) AS is_reached, status_code = 1 AS is_sold,
       CASE WHEN status_code = 1 THEN cost ELSE 0 END AS earned,
       CASE status_code WHEN 0 THEN 'FilterFailed' WHEN 1 THEN 'Sold' WHEN 2 THEN 'Decline' WHEN 3 THEN 'Error'
            WHEN 4 THEN 'Ignored' ELSE 'status ' || status_code END AS status_label,
       affiliate_id IN (13, 144, 145, 162) AS is_test, lender_id IN (22, 24) AS is_excluded
FROM (
    SELECT ping_id, business_date, lead_id, application_id, coalesce(affiliate_id, 0) AS affiliate_id,
           coalesce(lender_id, 0) AS lender_id, coalesce(tier_id, 0) AS tier_id,
           coalesce(status_code, 0) AS status_code, coalesce(cost, 0) AS cost, created_local,
           CASE WHEN regexp_matches(created_local, '^\d{4}-\d{2}-\d{2}T([01]\d|2[0-3])')
                THEN substr(created_local, 12, 2)::INT END AS local_hour
    FROM pings
)
