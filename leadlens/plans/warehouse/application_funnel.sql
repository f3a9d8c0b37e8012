-- uses: fact_stage
SELECT application_id, min(affiliate_id) AS affiliate_id, count(*) AS stage_events,
       count(DISTINCT stage_code) AS distinct_stages, max(funnel_order) AS deepest_order,
       min(created_utc) AS first_utc, max(created_utc) AS last_utc,
       date_diff('second', date_trunc('second', first_utc), date_trunc('second', last_utc)) AS journey_seconds,
       min(date_key) AS date_key, bool_or(stage_code = 3) AS accepted_terms,
       bool_or(stage_code = 7) AS statement_extracted, bool_or(stage_code = 8) AS began_sell,
       bool_or(stage_code = 9) AS completed_sell, bool_or(stage_code = 10) AS received_offer,
       bool_or(stage_code = 11) AS offer_accepted, bool_or(stage_code = 12) AS reached_interstitial,
       bool_or(stage_code = 13) AS declined, count(*) FILTER (stage_code = 10) AS offer_count,
       began_sell AND NOT completed_sell AS sell_never_completed
FROM fact_stage
WHERE stage_code BETWEEN 1 AND 13
GROUP BY application_id
