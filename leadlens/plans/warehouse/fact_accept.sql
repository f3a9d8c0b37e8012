-- uses: dated_accepts
SELECT accept_id, application_id, lead_id, affiliate_id, tier_id, created_utc, created_local, date_key FROM dated_accepts
