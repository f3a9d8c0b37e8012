-- uses: collect_tier_report
-- Daily tier rows with their listed lender and their owner, without the excluded lenders.
SELECT r.*, t.lender_id, coalesce(t.lender_id, -r.tier_id) AS owner_id, t.lender_name,
       CASE WHEN t.tier_id IS NOT NULL THEN coalesce(t.price, 0) END AS price
FROM collect_tier_report r LEFT JOIN lender_tiers t ON t.tier_id = r.tier_id
WHERE t.lender_id IS NULL OR t.lender_id NOT IN (22, 24)
