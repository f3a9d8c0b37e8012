-- uses: dated_applications
WITH broken(link, missing_key) AS (
    SELECT 'application_affiliate', affiliate_id::VARCHAR
    FROM applications ANTI JOIN affiliates USING (affiliate_id) WHERE affiliate_id IS NOT NULL
    UNION ALL SELECT 'application_lead', lead_id FROM applications ANTI JOIN leads USING (lead_id) WHERE lead_id IS NOT NULL
    UNION ALL SELECT 'accept_application', application_id FROM accepts ANTI JOIN applications USING (application_id)
    UNION ALL SELECT 'stage_application', application_id FROM stage_events ANTI JOIN applications USING (application_id)
    UNION ALL SELECT 'application_date', date_key::VARCHAR FROM dated_applications
              WHERE (year(local_date) BETWEEN 2021 AND 2032) IS NOT TRUE
    UNION ALL SELECT 'unknown_stage', stage_code::VARCHAR FROM stage_events WHERE (stage_code BETWEEN 1 AND 17) IS NOT TRUE
)
SELECT link, missing_key, count(*) AS orphan_rows FROM broken GROUP BY ALL
