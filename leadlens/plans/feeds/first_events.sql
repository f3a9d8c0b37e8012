-- The earliest-loaded copy of each stage event, with its Sydney time.
SELECT *, created_local::DATE AS local_date, strftime(created_local, '%Y%m%d')::INT AS date_key
FROM (
    SELECT *, timezone('Australia/Sydney', timezone('UTC', created_utc)) AS created_local
    FROM stage_events
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY loaded_utc) = 1
)
