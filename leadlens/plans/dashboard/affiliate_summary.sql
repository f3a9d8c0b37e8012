-- uses: shown_days, dated_accepts, first_events
WITH days AS (
    SELECT affiliate_id, local_date, count(*) AS n, avg(loan_amount) AS loan
    FROM dated_applications JOIN shown_days USING (local_date)
    GROUP BY ALL
), applied AS (
    SELECT affiliate_id, sum(n)::BIGINT AS applications, sum(loan * n) / sum(n) FILTER (loan IS NOT NULL) AS avg_loan
    FROM days
    GROUP BY ALL
), outcomes AS (
    SELECT affiliate_id, count(application_id) FILTER (what = 0) AS sold,
           count(application_id) FILTER (what = 10) AS offers, count(application_id) FILTER (what = 13) AS declines
    FROM (
        SELECT affiliate_id, local_date, application_id, 0 AS what FROM dated_accepts
        UNION SELECT affiliate_id, local_date, application_id, stage_code FROM first_events WHERE stage_code IN (10, 13)
    ) JOIN shown_days USING (local_date)
    GROUP BY ALL
)
SELECT a.affiliate_id, coalesce(nullif(display_name, ''), nullif(name, ''), 'Affiliate ' || a.affiliate_id) AS affiliate_name,
       a.applications, coalesce(o.sold, 0) AS sold, coalesce(offers, 0) AS offers, coalesce(declines, 0) AS declines,
       100 * coalesce(o.sold, 0) / a.applications AS sold_rate_pct, avg_loan
FROM applied a
LEFT JOIN outcomes o ON o.affiliate_id IS NOT DISTINCT FROM a.affiliate_id
LEFT JOIN affiliates f ON f.affiliate_id = a.affiliate_id
