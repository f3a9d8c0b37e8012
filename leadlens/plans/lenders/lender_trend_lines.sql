-- uses: lender_measures
WITH spread AS (
    SELECT *, unnest((SELECT list(DISTINCT {day: business_date, age: age}) FROM lender_measures)) AS point
    FROM lender_measures
    WHERE offered > 0
)
SELECT lender_id, measure, point.day AS business_date,
       CASE WHEN point.age + 6 <= (SELECT max(age) FROM lender_measures)
            THEN sum(if(age - point.age BETWEEN 0 AND 6, x, 0)) / nullif(sum(if(age - point.age BETWEEN 0 AND 6, n, 0)), 0)
       END AS rolling_value
FROM spread
GROUP BY lender_id, measure, point
