-- uses: apply_mapping_edits
WITH latest AS (
    SELECT * FROM apply_mapping_edits
    QUALIFY row_number() OVER (PARTITION BY tier_id, field ORDER BY at_utc DESC, log_id DESC) = 1
)
SELECT tier_id, lender_id,
       coalesce(max(new_value) FILTER (field = 'brand'), nullif(trim(lender_name, ' '), ''), nullif(name, ''),
                nullif(display_name, '')) AS brand,
       max(new_value) FILTER (field = 'company') AS company, max(new_value) FILTER (field = 'lender_type') AS lender_type,
       max(new_value) FILTER (field = 'notes') AS notes, count(field) > 0 AS is_mapped
FROM lender_tiers LEFT JOIN latest USING (tier_id)
GROUP BY tier_id, lender_id, lender_name, name, display_name
