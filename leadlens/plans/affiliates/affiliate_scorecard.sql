-- uses: recent_affiliate_rows, recent_pings, expected_sold_rate
WITH sums AS (
    SELECT source, affiliate_name AS report_name, affiliate_id, sum(received)::BIGINT AS leads, sum(sold)::BIGINT AS sold,
           sum(revenue) AS revenue, sum(commission) AS commission, sum(bs_cost) AS bs_cost, sum(profit) AS profit
    FROM recent_affiliate_rows
    GROUP BY ALL
    HAVING sum(received) > 0
), answers AS (
    SELECT affiliate_id, count(*) AS reached, avg(is_sold::INT) AS acceptance
    FROM recent_pings
    WHERE is_reached AND NOT is_excluded
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY profit::DOUBLE / s.leads DESC, source, report_name)::INT AS place, source, report_name,
       affiliate_id, coalesce(nullif(name, ''), report_name) AS affiliate_name, s.leads, sold, sold / s.leads AS sold_rate,
       revenue, commission, bs_cost, profit, revenue::DOUBLE / s.leads AS revenue_per_lead,
       profit::DOUBLE / s.leads AS profit_per_lead, coalesce(reached, 0) AS reached, acceptance, expected_rate,
       CASE WHEN expected_rate > 0 AND s.leads >= 100 THEN sold_rate / expected_rate END AS quality_index
FROM sums s
LEFT JOIN answers USING (affiliate_id)
LEFT JOIN expected_sold_rate USING (source, affiliate_id)
LEFT JOIN affiliates USING (affiliate_id)
QUALIFY place <= 80
