WITH gaps AS (
    SELECT *, at_utc - lag(at_utc) OVER (PARTITION BY username ORDER BY at_utc, log_id) > INTERVAL 900 SECOND AS paused
    FROM portal_log
    WHERE kind = 'view' AND username IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (paused) OVER (PARTITION BY username ORDER BY at_utc, log_id) AS session_no FROM gaps
), marked AS (
    SELECT *, path IS NOT NULL
              AND row_number() OVER (PARTITION BY username, session_no, path ORDER BY at_utc, log_id) = 1 AS is_new
    FROM numbered
)
SELECT username, min(at_utc) AS start_utc, max(at_utc) AS last_utc, count(*) AS views,
       (count(*) FILTER (is_new))::INT AS page_count,
       coalesce(string_agg(path, ' > ' ORDER BY at_utc, log_id) FILTER (is_new), '') AS pages
FROM marked
GROUP BY username, session_no
