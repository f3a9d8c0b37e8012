-- uses: collect_affiliate_reports
-- Daily affiliate rows without the test affiliates.
SELECT * FROM collect_affiliate_reports WHERE affiliate_id IS NULL OR affiliate_id NOT IN (13, 144, 145, 162)
