-- uses: entity_hours, norm_days
-- Hourly figures under each target date and side that they count toward, with their weight there.
SELECT unnest(['hourly', 'period']) AS ladder, business_date AS target_date, 'day' AS side, 1::DOUBLE AS weight, *
FROM entity_hours
UNION ALL
SELECT ladder, target_date, 'norm', weight, h.* FROM entity_hours h JOIN norm_days ON norm_date = business_date
