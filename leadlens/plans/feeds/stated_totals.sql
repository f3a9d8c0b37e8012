-- uses: report_parts
-- The totals of each standing report.
SELECT * FROM report_parts WHERE purpose = 'daily' AND part = 'totals'
