-- uses: ping_log
-- The pings of the last 30 finished days.
SELECT * FROM ping_log WHERE business_date BETWEEN '2026-09-14' AND '2026-10-13'
