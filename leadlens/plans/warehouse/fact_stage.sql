-- uses: first_events, stage_list
SELECT event_id, application_id, affiliate_id, stage_code, stage_label, funnel_order, in_funnel, created_utc,
       created_local, date_key, loaded_utc
FROM first_events LEFT JOIN stage_list USING (stage_code)
