-- Fetches with their feed, and their payload as `report` if they are good.
SELECT *, CASE kind WHEN 'affiliates' THEN 'external' WHEN 'internal_affiliates' THEN 'internal' ELSE kind END AS feed,
       CASE WHEN http_status = 200 AND json_valid(payload) AND regexp_matches(payload, '^\s*\{')
            THEN payload END AS report
FROM report_fetches
