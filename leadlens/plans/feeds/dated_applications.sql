-- Applications with their Sydney time and the number of their accepts.
SELECT *, created_local::DATE AS local_date, strftime(created_local, '%Y%m%d')::INT AS date_key
FROM (
    SELECT *, timezone('Australia/Sydney', timezone('UTC', created_utc)) AS created_local,
           (SELECT count(*) FROM accepts c WHERE c.application_id = a.application_id) AS accept_count
    FROM applications a
)
