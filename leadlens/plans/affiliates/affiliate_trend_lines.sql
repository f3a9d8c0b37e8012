-- uses: affiliate_measures
WITH axis AS (SELECT DISTINCT source, business_date, age, max(age) OVER (PARTITION BY source) AS oldest FROM affiliate_measures)
SELECT source, affiliate_id, measure, a.business_date,
       CASE WHEN a.age + 6 <= oldest
            THEN sum(if(m.age - a.age BETWEEN 0 AND 6, x, 0))::DOUBLE / nullif(sum(if(m.age - a.age BETWEEN 0 AND 6, n, 0)), 0)
       END AS rolling_value
FROM affiliate_measures m JOIN axis a USING (source)
WHERE leads > 0 AND applies
GROUP BY source, affiliate_id, measure, a.business_date, a.age, oldest
