-- uses: owned_tier_rows, trend_period
-- Each rate's daily numerator `x` and denominator `n`; `age` is 1 on the latest day.
SELECT owner_id AS lender_id, business_date, revenue, dense_rank() OVER (ORDER BY business_date DESC) AS age,
       sum(processed) OVER (PARTITION BY owner_id) AS offered,
       unnest(['filter_pass', 'acceptance', 'redirect_rate']) AS measure,
       unnest([sent, accepted, redirect]) AS x, unnest([processed, sent, accepted]) AS n
FROM owned_tier_rows JOIN trend_period USING (business_date)
