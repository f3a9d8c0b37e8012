WITH fields AS (
    SELECT *, left(nullif(trim(if(field = 'lender_type', lower(given), given), ' '), ''), if(field = 'notes', 1000, 120)) AS new_value
    FROM (
        SELECT log_id, at_utc, username, tier_id, lender_id, unnest(['brand', 'company', 'lender_type', 'notes']) AS field,
               unnest([form.brand, form.company, form.lender_type, form.notes]) AS given
        FROM portal_log
        WHERE kind = 'edit' AND lower(trim(coalesce(form.lender_type, ''), ' ')) IN ('', 'direct', 'network', 'product', 'other')
    )
    WHERE given IS NOT NULL
), settings AS (
    SELECT log_id, tier_id, field, at_utc, username, new_value FROM fields WHERE tier_id IS NOT NULL
    UNION ALL
    SELECT log_id, t.tier_id, field, at_utc, username, new_value
    FROM fields f JOIN lender_tiers t USING (lender_id)
    WHERE f.tier_id IS NULL AND field <> 'notes' AND new_value IS NOT NULL
)
SELECT log_id, tier_id, field, at_utc, username,
       lag(new_value) OVER (PARTITION BY tier_id, field ORDER BY at_utc, log_id) AS old_value, new_value
FROM settings
QUALIFY old_value IS DISTINCT FROM new_value
