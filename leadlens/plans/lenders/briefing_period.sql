-- The four weeks that the buyer briefing covers.
SELECT DATE '2026-09-16' + unnest(range(28))::INT AS business_date
