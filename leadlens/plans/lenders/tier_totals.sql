-- uses: owned_tier_rows, trend_period
SELECT tier_id, owner_id AS lender_id, max(tier_name) AS tier_name, price, sum(processed)::BIGINT AS processed,
       sum(sent)::BIGINT AS sent, sum(accepted)::BIGINT AS accepted, sum(redirect)::BIGINT AS redirect,
       sum(revenue) AS revenue, sum(commission) AS commission, sum(profit) AS profit
FROM owned_tier_rows r JOIN trend_period USING (business_date)
GROUP BY tier_id, owner_id, price
HAVING sum(r.processed) > 0
