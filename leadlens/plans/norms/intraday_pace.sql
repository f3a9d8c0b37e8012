-- uses: compared_hours
WITH figures AS (
    SELECT side, local_hour AS at_hour, unnest(['leads', 'sold', 'sold_value']) AS measure,
           unnest([leads * weight, sold * weight, sold_value * weight]) AS v
    FROM compared_hours
    WHERE ladder = 'hourly' AND target_date = '2026-10-14' AND scope = 'total'
), grid AS (
    SELECT measure, unnest(range((SELECT max(local_hour) + 1 FROM ping_log WHERE business_date = '2026-10-14')))::INT AS local_hour
    FROM unnest(['leads', 'sold', 'sold_value']) m(measure)
), running AS (
    SELECT measure, local_hour, sum(if(side = 'day' AND at_hour <= local_hour, v, 0)) AS so_far,
           sum(if(side = 'norm' AND at_hour <= local_hour, v, 0)) AS norm_so_far,
           sum(if(side = 'norm', v, 0)) AS norm_total, so_far / nullif(norm_so_far, 0) AS pace
    FROM grid LEFT JOIN figures USING (measure)
    GROUP BY measure, local_hour
)
SELECT r.*, r.so_far + (r.norm_total - r.norm_so_far) * (r.pace * l.norm_so_far + 40) / (l.norm_so_far + 40) AS projected
FROM running r JOIN running l ON l.measure = 'leads' AND l.local_hour = r.local_hour
