-- uses: collect_quality_by_tier, trend_period
-- The period's tier band counts with each tier's owner; `age` is 1 on the latest day that any tier has.
SELECT * FROM (
    SELECT q.*, coalesce(t.lender_id, -q.tier_id) AS owner_id, dense_rank() OVER (ORDER BY business_date DESC) AS age
    FROM collect_quality_by_tier q JOIN trend_period USING (business_date) LEFT JOIN lender_tiers t USING (tier_id)
)
WHERE owner_id NOT IN (22, 24)
