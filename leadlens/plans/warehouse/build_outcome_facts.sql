-- uses: dated_applications, applicant_bands, pivot_attribution, ping_log
WITH bands AS (
    SELECT application_id, max(band) FILTER (present AND metric = 'Age') AS age_band,
           max(band) FILTER (present AND metric = 'WagesAndCentrelinkMonthly') AS income_band,
           max(band) FILTER (present AND metric = 'GamblingPercentageOfIncome') AS gambling_band,
           max(band) FILTER (present AND metric = 'TotalDishonours') AS dishonours_band
    FROM (FROM applicant_bands QUALIFY metric_id = max(metric_id) OVER (PARTITION BY application_id))
    GROUP BY application_id
), answers AS (
    SELECT application_id, count(*) AS n, count(DISTINCT lender_id) FILTER (is_reached) AS lenders,
           count(*) FILTER (is_sold) AS sold, sum(earned) AS earned,
           first(tier_id ORDER BY cost DESC, ping_id) FILTER (is_sold) AS best_tier_id
    FROM (SELECT DISTINCT ON (ping_id) * FROM ping_log)
    GROUP BY application_id
)
SELECT application_id, affiliate_id, date_key, age_band, income_band, gambling_band, dishonours_band,
       utm_source, utm_campaign, kw, crtv, coalesce(n, 0) AS pings, coalesce(lenders, 0) AS lenders_reached,
       coalesce(sold, 0) AS sales, coalesce(earned, 0) AS sold_value, best_tier_id, coalesce(recorded, 0) AS accepts
FROM (SELECT application_id, affiliate_id, date_key FROM dated_applications)
LEFT JOIN bands USING (application_id)
LEFT JOIN pivot_attribution USING (application_id)
LEFT JOIN answers USING (application_id)
LEFT JOIN (SELECT application_id, count(*) AS recorded FROM accepts GROUP BY application_id) USING (application_id)
