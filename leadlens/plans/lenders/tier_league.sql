-- uses: collect_tier_report
SELECT row_number() OVER (ORDER BY sum(r.profit) DESC, tier_id, tier_name)::INT AS place, tier_id, tier_name,
       sum(sent)::BIGINT AS sent, sum(accepted)::BIGINT AS accepted, 100 * sum(accepted) / sum(sent) AS conversion_pct,
       sum(revenue) AS revenue, sum(commission) AS commission, sum(profit) AS profit
FROM collect_tier_report r
WHERE business_date BETWEEN '2026-09-14' AND '2026-10-13'
GROUP BY tier_id, tier_name
HAVING sum(r.sent) > 0
QUALIFY place <= 40
