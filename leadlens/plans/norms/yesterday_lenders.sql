-- uses: compared_hours
-- Each lender's sales yesterday and on a typical day, beside the whole market's.
SELECT * FROM (
    SELECT scope, entity_id AS lender_id,
           sum(if(side = 'day', sold, 0))::BIGINT AS day_sold, sum(if(side = 'norm', sold * weight, 0)) AS norm_sold,
           sum(if(side = 'day', sold_value, 0))::DOUBLE AS day_value,
           sum(if(side = 'norm', sold_value * weight, 0)) AS norm_value,
           sum(sum(if(side = 'day', leads, 0))) OVER () AS day_leads,
           sum(sum(if(side = 'norm', leads * weight, 0))) OVER () AS norm_leads
    FROM compared_hours
    WHERE ladder = 'hourly' AND target_date = '2026-10-13' AND scope IN ('total', 'lender')
    GROUP BY scope, entity_id
)
WHERE scope = 'lender'
