-- uses: fact_stage
-- Every move between consecutive funnel stages with its wait, from which the percentiles are estimated.
SELECT affiliate_id, lag(stage_code) OVER journey AS from_stage, stage_code,
       (epoch_us(created_utc) - lag(epoch_us(created_utc)) OVER journey) / 1e6
FROM fact_stage
WHERE in_funnel AND application_id IS NOT NULL AND created_utc IS NOT NULL
WINDOW journey AS (PARTITION BY application_id ORDER BY created_utc, event_id)
QUALIFY from_stage IS NOT NULL
