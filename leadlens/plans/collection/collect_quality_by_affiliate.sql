-- uses: applicant_bands, collect_affiliate_reports
WITH kept AS (
    SELECT * FROM applicant_bands a
    WHERE present AND is_split AND EXISTS (
        SELECT 1 FROM collect_affiliate_reports r
        WHERE r.business_date = a.business_date AND r.affiliate_id = a.affiliate_id AND r.received > 0)
), free_text AS (
    SELECT business_date, affiliate_id, metric FROM kept WHERE is_category GROUP BY ALL HAVING count(DISTINCT [text]) > 50
)
SELECT business_date, affiliate_id, metric, band, result, band_order, count(*) AS n
FROM kept ANTI JOIN free_text USING (business_date, affiliate_id, metric)
WHERE result <> 'Not Processed'
GROUP BY ALL
