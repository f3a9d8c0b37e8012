-- uses: report_parts
SELECT business_date, tier_id, max(tier_name) AS tier_name, sum(ignored)::BIGINT AS ignored,
       sum(processed)::BIGINT AS processed, sum(sent)::BIGINT AS sent, sum(accepted)::BIGINT AS accepted,
       sum(blacklist)::BIGINT AS blacklist, sum(redirect)::BIGINT AS redirect, sum(extra_income) AS extra_income,
       sum(revenue) AS revenue, sum(commission) AS commission, sum(profit) AS profit,
       sum(blacklist_price) AS blacklist_price
FROM report_parts
WHERE purpose = 'daily' AND part = 'item' AND feed = 'tiers'
GROUP BY ALL
