-- uses: dated_applications
SELECT local_date, affiliate_id, count(*) AS applications, avg(loan_amount) AS avg_loan
FROM dated_applications
WHERE created_utc >= '2026-07-16 04:00:00'
GROUP BY ALL
