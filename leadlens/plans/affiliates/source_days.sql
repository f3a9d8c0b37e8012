-- uses: stated_totals
WITH calendar AS (
    SELECT source, DATE '2026-09-16' + unnest(range(28))::INT AS business_date FROM unnest(['external', 'internal']) s(source)
)
SELECT source, c.business_date, sum(received)::BIGINT AS received, sum(sold)::BIGINT AS sold, sum(revenue) AS revenue
FROM calendar c LEFT JOIN stated_totals t ON t.feed = c.source AND t.business_date = c.business_date
GROUP BY ALL
