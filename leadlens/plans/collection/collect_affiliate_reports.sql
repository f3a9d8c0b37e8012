-- uses: report_parts
SELECT business_date, feed AS source, affiliate_name, affiliate_id, sum(received)::BIGINT AS received,
       sum(accepted_tc)::BIGINT AS accepted_tc, sum(bs_refreshed)::BIGINT AS bs_refreshed,
       sum(duplicate)::BIGINT AS duplicate, sum(bs_extracted)::BIGINT AS bs_extracted,
       sum(submitted)::BIGINT AS submitted, sum(sold)::BIGINT AS sold, sum(decline)::BIGINT AS decline,
       sum(redirect)::BIGINT AS redirect, sum(funded)::BIGINT AS funded, sum(revenue) AS revenue,
       sum(commission) AS commission, sum(bs_cost) AS bs_cost, sum(final_commission) AS final_commission,
       sum(profit) AS profit, sum(final_profit) AS final_profit, sum(adword_spent) AS adword_spent
FROM report_parts
WHERE purpose = 'daily' AND part = 'item' AND feed IN ('external', 'internal')
GROUP BY ALL
