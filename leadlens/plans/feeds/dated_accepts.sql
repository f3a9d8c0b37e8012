-- Accepts with their Sydney time.
SELECT *, created_local::DATE AS local_date, strftime(created_local, '%Y%m%d')::INT AS date_key
FROM (SELECT *, timezone('Australia/Sydney', timezone('UTC', created_utc)) AS created_local FROM accepts)
