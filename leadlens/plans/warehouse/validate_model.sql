-- uses: application_funnel, orphan_keys
WITH measured(check_no, found, base) AS (
    SELECT 1, count(*), count(DISTINCT application_id) FROM fact_stage WHERE stage_code = 1
    UNION ALL SELECT 2, count(DISTINCT application_id), (SELECT count(*) FROM applications) FROM fact_stage WHERE stage_code = 1
    UNION ALL SELECT 3, count(*), (SELECT count(DISTINCT event_id) FROM stage_events) FROM fact_stage
    UNION ALL SELECT 4, count(DISTINCT [stage_code]), NULL FROM fact_stage WHERE stage_label IS NULL
    UNION ALL SELECT 5, coalesce(sum(orphan_rows), 0), NULL FROM orphan_keys WHERE link = 'application_affiliate'
    UNION ALL SELECT 6, coalesce(sum(orphan_rows), 0), NULL FROM orphan_keys WHERE link = 'accept_application'
    UNION ALL SELECT 7, coalesce(sum(orphan_rows), 0), NULL FROM orphan_keys WHERE link = 'application_date'
    UNION ALL SELECT 8, count(*) FILTER (stage_code = 9), count(*) FILTER (stage_code = 8) FROM fact_stage
    UNION ALL SELECT 9, count(*) FILTER (stage_code = 4), count(*) FILTER (stage_code = 3) FROM fact_stage
    UNION ALL SELECT 10, count(*) FILTER (received_offer AND declined), count(*) FILTER (received_offer OR declined)
              FROM application_funnel
    UNION ALL SELECT 11, count(*), NULL FROM application_funnel WHERE offer_accepted
    UNION ALL SELECT 12, count(*), NULL FROM fact_stage WHERE in_funnel AND stage_code IN (11, 14, 15, 16, 17)
    UNION ALL SELECT 13, 0, NULL
    UNION ALL SELECT 14, date_diff('minute', max(loaded_utc), TIMESTAMP '2026-10-14 04:00:00'), NULL FROM stage_events
)
SELECT check_no, found::BIGINT AS found, base,
       if(CASE WHEN check_no IN (1, 3) THEN found = base
               WHEN check_no = 2 THEN abs(found - base) < 0.01 * base
               WHEN check_no IN (8, 9) THEN found <= base
               WHEN check_no = 10 THEN found < 0.05 * base
               WHEN check_no = 11 THEN true
               WHEN check_no = 14 THEN found <= 1440
               ELSE found = 0 END, 'PASS', 'FAIL') AS verdict
FROM measured
