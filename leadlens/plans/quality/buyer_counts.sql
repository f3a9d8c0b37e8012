-- uses: owned_tier_counts
-- Every count once for its tier and once for the tier's owner.
SELECT *, if(scope = 'tier', tier_id, owner_id) AS buyer_id
FROM (SELECT *, unnest(['tier', 'lender']) AS scope FROM owned_tier_counts)
