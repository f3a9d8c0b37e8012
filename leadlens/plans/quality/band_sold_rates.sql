-- uses: source_income_bands, collect_lead_quality
SELECT *, sold / leads AS sold_rate
FROM (
    SELECT source, band, band_order, sum(leads)::BIGINT AS leads, sum(sold)::BIGINT AS sold
    FROM source_income_bands
    GROUP BY ALL
    UNION ALL
    SELECT 'all', band, band_order, sum(n)::BIGINT, sum(if(result = 'Sold', n, 0))::BIGINT
    FROM collect_lead_quality
    WHERE metric = 'WagesAndCentrelinkMonthly' AND business_date BETWEEN '2026-09-14' AND '2026-10-13'
    GROUP BY band, band_order
)
