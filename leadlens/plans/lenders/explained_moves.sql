-- uses: buyer_digest, lender_identity, tier_events, failed_filter_weeks
-- What explain_lender_moves gives when it is told where the failed filters are.
WITH main AS (
    SELECT section, lender_id, tier_id, revenue,
           (row_number() OVER (PARTITION BY lender_id ORDER BY revenue DESC, tier_id))::INT AS place
    FROM buyer_digest JOIN tier_totals USING (lender_id)
    WHERE section IN ('flagged', 'mover')
    QUALIFY place <= 4
)
SELECT section, m.lender_id, brand, company, lender_type, m.place, m.tier_id, revenue, event, since_date,
       filter_name, last_week, week_before, four_weeks_back
FROM main m
LEFT JOIN lender_identity i ON i.lender_id = m.lender_id
LEFT JOIN tier_events e ON e.tier_id = m.tier_id
LEFT JOIN failed_filter_weeks f ON f.tier_id = m.tier_id AND f.place = 1 AND m.place <= 2 AND section = 'flagged'
