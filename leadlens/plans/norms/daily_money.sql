-- uses: real_affiliate_rows, live_money
SELECT business_date, source, false AS is_live, sum(received)::BIGINT AS received, sum(sold)::BIGINT AS sold,
       sum(revenue) AS revenue, sum(bs_cost) AS bs_cost, sum(adword_spent) AS adword_spent, sum(profit) AS profit
FROM real_affiliate_rows
GROUP BY business_date, source
UNION ALL
SELECT business_date, source, true, received, sold, revenue, bs_cost, adword_spent, profit
FROM live_money ANTI JOIN real_affiliate_rows USING (business_date, source)
