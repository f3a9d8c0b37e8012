-- uses: dated_applications, band_limits
WITH aged AS (
    SELECT *, CASE WHEN date_of_birth BETWEEN '1910-01-01' AND local_date
                   THEN year(local_date) - year(date_of_birth)
                        - (strftime(local_date, '%m%d') < strftime(date_of_birth, '%m%d'))::INT END AS years
    FROM dated_applications
), groups AS (
    SELECT upper(nullif(trim(state_code, ' '), '')) AS state_code, nullif(trim(post_code, ' '), '') AS post_code,
           coalesce(band, 'unknown') AS age_band, count(DISTINCT lead_id) < 10 AS suppressed, count(*) AS applications,
           count(DISTINCT lead_id) AS leads, count(*) FILTER (accept_count > 0) AS sold, avg(monthly_income) AS avg_income
    FROM aged LEFT JOIN band_limits ON metric = 'Age' AND years >= low AND years < high
    GROUP BY 1, 2, 3
)
SELECT state_code, post_code, age_band, suppressed, if(suppressed, NULL, applications) AS applications,
       if(suppressed, NULL, leads) AS leads, if(suppressed, NULL, sold) AS sold,
       if(suppressed, NULL, avg_income) AS avg_income
FROM groups
