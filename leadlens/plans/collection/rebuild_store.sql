-- uses: stated_totals, collect_ping_log, collect_lead_quality, collect_quality_by_affiliate, collect_quality_by_tier
WITH evidence(kind, business_date, has_input, stored) AS (
    SELECT kind, business_date, true, 0 FROM newest_reports WHERE purpose = 'daily'
    UNION ALL SELECT 'tiers', business_date, false, 1 FROM collect_tier_report
    UNION ALL SELECT if(source = 'external', 'affiliates', 'internal_affiliates'), business_date, false, 1
              FROM collect_affiliate_reports
    UNION ALL SELECT 'lender_results', business_date, true, 1 FROM collect_ping_log
    UNION ALL SELECT 'quality', business_date, true, 0 FROM readable_applicants
    UNION ALL SELECT 'quality', business_date, false, 1 FROM collect_lead_quality
    UNION ALL SELECT 'quality_by_affiliate', business_date, affiliate_id IS NOT NULL AND received > 0, 0
              FROM collect_affiliate_reports
    UNION ALL SELECT 'quality_by_affiliate', business_date, false, 1 FROM collect_quality_by_affiliate
    UNION ALL SELECT 'quality_by_tier', business_date, true, 0 FROM collect_tier_report
    UNION ALL SELECT 'quality_by_tier', business_date, false, 1 FROM collect_quality_by_tier
    UNION ALL SELECT unnest(['tiers', 'affiliates', 'internal_affiliates', 'lender_results', 'quality',
                             'quality_by_affiliate', 'quality_by_tier']), DATE '2026-10-13', false, 0
)
SELECT kind, (count(DISTINCT business_date) FILTER (has_input))::INT AS days_ok, 90 - days_ok AS days_failed,
       sum(stored)::BIGINT AS rows_stored
FROM evidence
WHERE business_date BETWEEN '2026-07-16' AND '2026-10-13'
GROUP BY kind
UNION ALL SELECT 'lender_lookup', 90, 0, count(*) FROM lender_tiers
UNION ALL SELECT 'affiliate_lookup', 90, 0, count(*) FROM affiliates
