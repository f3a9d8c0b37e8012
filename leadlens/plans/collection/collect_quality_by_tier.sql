-- uses: applicant_bands, ping_log, collect_tier_report
WITH paired AS (
    SELECT a.business_date, p.tier_id, a.metric, a.band, p.status_label AS result, a.band_order, a.is_category, a.text
    FROM applicant_bands a
    JOIN ping_log p USING (application_id)
    JOIN collect_tier_report r ON r.business_date = a.business_date AND r.tier_id = p.tier_id AND r.processed > 0
    WHERE present AND is_split
), free_text AS (
    SELECT business_date, tier_id, metric FROM paired WHERE is_category GROUP BY ALL HAVING count(DISTINCT [text]) > 50
)
SELECT business_date, tier_id, metric, band, result, band_order, count(*) AS n
FROM paired ANTI JOIN free_text USING (business_date, tier_id, metric)
GROUP BY ALL
