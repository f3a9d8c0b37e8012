-- uses: yesterday_lenders
SELECT lender_id, day_sold AS sold, norm_sold / nullif(norm_leads, 0) * day_leads AS expected, day_sold - expected AS gap,
       day_sold / nullif(day_leads, 0) AS buy_rate, norm_sold / nullif(norm_leads, 0) AS norm_rate
FROM yesterday_lenders
WHERE day_leads > 0 AND abs(gap) >= 2 AND abs(gap) >= sqrt(expected)
