-- uses: collect_quality_by_affiliate, real_affiliate_rows
-- Each real affiliate's leads and sales per income band, under every source that has named it.
SELECT source, affiliate_id, band, band_order, sum(n) AS leads, sum(if(result = 'Sold', n, 0)) AS sold
FROM collect_quality_by_affiliate JOIN (SELECT DISTINCT source, affiliate_id FROM real_affiliate_rows) USING (affiliate_id)
WHERE metric = 'WagesAndCentrelinkMonthly' AND business_date BETWEEN '2026-09-14' AND '2026-10-13'
GROUP BY ALL
