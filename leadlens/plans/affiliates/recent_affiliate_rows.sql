-- uses: real_affiliate_rows
-- Real affiliates' rows of the last 30 finished days.
SELECT * FROM real_affiliate_rows WHERE business_date BETWEEN '2026-09-14' AND '2026-10-13'
