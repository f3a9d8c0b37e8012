-- uses: dated_applications
SELECT date_key, affiliate_id, 'FY' || year(local_date + INTERVAL 6 MONTH) AS financial_label,
       name AS affiliate_name, is_internal, count(*) AS applications, count(DISTINCT lead_id) AS distinct_leads,
       count(*) FILTER (accept_count > 0) AS applications_sold, sum(accept_count)::BIGINT AS accept_events,
       100 * applications_sold / count(*) AS sold_rate_pct, avg(loan_amount) AS avg_loan,
       avg(monthly_income) AS avg_income
FROM dated_applications LEFT JOIN affiliates USING (affiliate_id)
WHERE year(local_date) BETWEEN 2021 AND 2032
GROUP BY 1, 2, 3, 4, 5
