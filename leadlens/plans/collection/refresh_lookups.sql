SELECT 'affiliate' AS lookup, affiliate_id AS entity_id, name AS entity_name, group_name AS parent_name,
       NULL::BIGINT AS lender_id, NULL::DECIMAL(18, 4) AS price, is_internal IS TRUE AS is_internal,
       is_active IS TRUE AND is_deleted IS NOT TRUE AS is_active
FROM affiliates
UNION ALL
SELECT 'tier', tier_id, coalesce(nullif(name, ''), display_name), lender_name, coalesce(lender_id, 0),
       coalesce(price, 0), NULL, is_active IS TRUE
FROM lender_tiers
