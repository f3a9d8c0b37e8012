-- The dates over which trends are tested. The buyer briefing sets a shorter period in its place.
SELECT DATE '2026-09-14' + unnest(range(30))::INT AS business_date
