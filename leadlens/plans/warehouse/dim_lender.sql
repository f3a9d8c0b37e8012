SELECT lender_id, max(nullif(trim(lender_name, ' '), '')) AS lender_name, count(*) AS tiers,
       bool_or(is_active IS TRUE) AS is_active
FROM lender_tiers
WHERE lender_id IS NOT NULL
GROUP BY lender_id
