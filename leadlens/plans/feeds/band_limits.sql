-- Each numeric metric's bands. A band starts at the first number of its label; the first is open below.
WITH labels(metric, labels) AS (VALUES
    ('Age', '<18 18-24 25-34 35-44 45-54 55-64 65+'),
    ('WagesMonthly', '<1000 1000-2000 2000-3000 3000-4000 4000-5000 5000-7500 7500+'),
    ('WagesAndCentrelinkMonthly', '<1 1-1000 1000-2000 2000-3000 3000+'),
    ('LoanAmount', '<1000 1000-2000 2000-3000 3000-5000 5000+'),
    ('GamblingPercentageOfIncome', '0 0-1% 1-5% 5-15% 15-30% 30%+'),
    ('CentrelinkAsPercentOfIncome', '0 0-25% 25-50% 50-75% 75%+'),
    ('IncomeSpentOnDayOfDeposit', '<25 25-50 50-75 75-100 100+'),
    ('TotalDishonours', '0 1 2 3-5 6-10 11+'),
    ('TotalSaccDishonours', '0 1 2 3-5 6+'),
    ('DishonourGreaterThan50DaysLast30Days', '0 1 2 3+'),
    ('SaccLoansFundedInLast14Days', '0 1 2 3+'),
    ('SaccLoanFundedInStatementPeriod', '0 1 2-3 4+')
), bands AS (
    SELECT metric, unnest(string_split(labels, ' ')) AS band, unnest(range(len(string_split(labels, ' ')))) AS band_order
    FROM labels
), starts AS (
    SELECT *, CASE WHEN band_order = 0 THEN '-inf'::DOUBLE
                   ELSE greatest(regexp_extract(band, '\d+')::DOUBLE, 0.0001) END AS low
    FROM bands
)
SELECT *, lead(low, 1, 'inf'::DOUBLE) OVER (PARTITION BY metric ORDER BY band_order) AS high FROM starts
