-- uses: named_failures
SELECT local_date, lender_id, filter_name, count(*) AS failures, count(DISTINCT application_id) AS applications,
       row_number() OVER (PARTITION BY local_date, lender_id ORDER BY count(*) DESC, filter_name)::INT AS place
FROM named_failures
GROUP BY 1, 2, 3
