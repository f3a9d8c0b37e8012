-- uses: recent_affiliate_rows
-- Each measure's daily numerator `x` and denominator `n`; `age` is 1 on the source's latest day.
SELECT *, NOT (measure = 'leads_to_statement' AND source = 'external' AND affiliate_id IN (59, 63, 189)) AS applies
FROM (
    SELECT source, affiliate_id, business_date, dense_rank() OVER (PARTITION BY source ORDER BY business_date DESC) AS age,
           (sum(received) OVER (PARTITION BY source, affiliate_id))::BIGINT AS leads,
           unnest(['leads_to_statement', 'submitted_to_sold', 'earnings_per_lead']) AS measure,
           unnest([bs_extracted, sold, revenue]) AS x, unnest([received, submitted, received]) AS n
    FROM recent_affiliate_rows
    WHERE affiliate_id IS NOT NULL
)
