WITH days AS (SELECT DISTINCT business_date FROM pings),
near AS (
    SELECT t.business_date AS target_date, c.business_date AS norm_date, t.business_date - c.business_date AS back
    FROM days t JOIN days c ON c.business_date BETWEEN t.business_date - 56 AND t.business_date + 56
    WHERE c.business_date < '2026-10-14' AND c.business_date <> t.business_date
), candidates AS (
    SELECT * FROM (SELECT *, unnest([1, 2, 3, 4]) AS rung FROM near)
    WHERE CASE rung WHEN 1 THEN back > 0 AND back % 7 = 0 WHEN 2 THEN back BETWEEN 1 AND 28
                    WHEN 3 THEN back % 7 = 0 ELSE abs(back) <= 28 END
    QUALIFY rung = 2 OR row_number() OVER (PARTITION BY target_date, rung ORDER BY abs(back), norm_date DESC) <= 4
), sizes AS (
    SELECT target_date, count(*) FILTER (rung = 1) AS n1, count(*) FILTER (rung = 2) AS n2, count(*) FILTER (rung = 3) AS n3
    FROM candidates
    GROUP BY target_date
), chosen AS (
    SELECT 'hourly' AS ladder, target_date, if(n1 >= 3, 1, 2) AS rung FROM sizes
    UNION ALL
    SELECT 'period', target_date, CASE WHEN n1 >= 3 THEN 1 WHEN n2 < 3 AND n3 > 0 THEN 3 WHEN n2 > 0 THEN 2 ELSE 4 END
    FROM sizes
    WHERE target_date < '2026-10-14'
)
SELECT ladder, target_date, norm_date, rung, 1 / count(*) OVER (PARTITION BY ladder, target_date) AS weight
FROM chosen JOIN candidates USING (target_date, rung)
