-- uses: owned_tier_counts
SELECT scope, if(scope = 'lender', owner_id, NULL) AS lender_id, metric, band, band_order, sum(n)::BIGINT AS offered,
       sum(if(result IN ('Sold', 'Decline', 'Error'), n, 0))::BIGINT AS passed,
       sum(if(result = 'Sold', n, 0))::BIGINT AS bought
FROM (SELECT *, unnest(['lender', 'all']) AS scope FROM owned_tier_counts)
WHERE metric NOT IN ('EmploymentStatus', 'TimeAtEmployer')
GROUP BY ALL
