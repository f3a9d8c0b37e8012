-- uses: ping_log
SELECT business_date, count(*) AS pings, count(*) - count(t.tier_id) AS unlisted_tier,
       count(*) FILTER (p.lender_id <> t.lender_id) AS other_lender, count(*) FILTER (cost <> price) AS other_price,
       coalesce(sum(cost - price) FILTER (is_sold), 0) AS sold_above_list
FROM ping_log p LEFT JOIN (SELECT tier_id, lender_id, coalesce(price, 0) AS price FROM lender_tiers) t USING (tier_id)
GROUP BY business_date
