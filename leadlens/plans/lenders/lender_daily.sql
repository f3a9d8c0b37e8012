-- uses: owned_tier_rows
SELECT scope, business_date, if(scope = 'lender', owner_id, NULL) AS lender_id,
       max(coalesce(nullif(trim(lender_name, ' '), ''), tier_name)) FILTER (scope = 'lender') AS lender_name,
       sum(processed)::BIGINT AS processed, sum(sent)::BIGINT AS sent, sum(accepted)::BIGINT AS accepted,
       sum(redirect)::BIGINT AS redirect, sum(revenue) AS revenue, sum(commission) AS commission, sum(profit) AS profit
FROM (SELECT *, unnest(['lender', 'all']) AS scope FROM owned_tier_rows)
WHERE business_date BETWEEN '2026-09-14' AND '2026-10-13'
GROUP BY 1, 2, 3
