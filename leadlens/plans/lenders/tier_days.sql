-- uses: listed_tier_rows
WITH grid AS (
    SELECT *, DATE '2026-09-16' + unnest(range(28))::INT AS business_date
    FROM (
        SELECT DISTINCT tier_id, lender_id FROM listed_tier_rows
        WHERE business_date BETWEEN '2026-09-16' AND '2026-10-13'
          AND (processed <> 0 OR sent <> 0 OR accepted <> 0 OR revenue <> 0)
    )
)
SELECT tier_id, business_date, grid.lender_id, coalesce(processed, 0) AS offered, coalesce(sent, 0) AS passed,
       coalesce(accepted, 0) AS bought, coalesce(revenue, 0) AS revenue
FROM grid LEFT JOIN listed_tier_rows USING (tier_id, business_date)
