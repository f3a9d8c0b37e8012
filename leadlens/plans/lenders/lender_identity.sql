-- uses: tier_identity
SELECT lender_id, count(*) AS tiers, count(*) FILTER (is_mapped) AS mapped_tiers,
       first(brand ORDER BY brand_tiers DESC, brand) AS brand, first(company ORDER BY company_tiers DESC, company) AS company,
       if(count(DISTINCT lender_type) = 1, max(lender_type), NULL) AS lender_type
FROM (
    SELECT *, count(brand) OVER (PARTITION BY lender_id, brand) AS brand_tiers,
           count(company) OVER (PARTITION BY lender_id, company) AS company_tiers
    FROM tier_identity
)
GROUP BY lender_id
