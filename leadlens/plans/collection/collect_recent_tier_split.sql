-- uses: collect_quality_by_tier
SELECT * FROM collect_quality_by_tier WHERE business_date BETWEEN '2026-10-07' AND '2026-10-13'
