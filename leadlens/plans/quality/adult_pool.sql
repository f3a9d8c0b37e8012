-- uses: collect_lead_quality, trend_period
-- The period's counts over all applicants, for the metrics that buyers are profiled on.
SELECT * FROM collect_lead_quality JOIN trend_period USING (business_date)
WHERE metric NOT IN ('HasPrimaryIncomeSource', 'IsAustralianResident') AND NOT (metric = 'Age' AND band = '<18')
