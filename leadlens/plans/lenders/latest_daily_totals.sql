-- uses: stated_totals
SELECT business_date, row_number() OVER (ORDER BY business_date DESC)::INT AS place, sum(ignored)::BIGINT AS ignored,
       sum(processed)::BIGINT AS processed, sum(sent)::BIGINT AS sent, sum(accepted)::BIGINT AS accepted,
       sum(redirect)::BIGINT AS redirect, sum(revenue) AS revenue, sum(commission) AS commission, sum(profit) AS profit,
       100 * sum(accepted) / nullif(sum(sent), 0) AS conversion_pct
FROM stated_totals
WHERE feed = 'tiers'
GROUP BY business_date
QUALIFY place <= 90
