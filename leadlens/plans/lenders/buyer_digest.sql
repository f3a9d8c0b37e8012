-- uses: briefing_period as trend_period, lender_trends, tier_totals, lender_weeks, pair_drilldown, buyer_mix_shifts
WITH flagged AS (SELECT DISTINCT lender_id, revenue FROM lender_trends WHERE flag),
gaps AS (SELECT DISTINCT lender_id, revenue_gap FROM lender_weeks)
SELECT 'flagged' AS section, lender_id, NULL::VARCHAR AS subject, revenue::DOUBLE AS amount FROM flagged
UNION ALL (
    SELECT 'flagged_tier', lender_id, tier_id::VARCHAR, revenue FROM tier_totals SEMI JOIN flagged USING (lender_id)
    QUALIFY row_number() OVER (PARTITION BY lender_id ORDER BY revenue DESC, tier_id) <= 4
) UNION ALL (
    SELECT 'mover', lender_id, NULL, coalesce(abs(rel_change * revenue), 0) AS amount
    FROM lender_trends ANTI JOIN flagged USING (lender_id)
    WHERE measure = 'acceptance' ORDER BY amount DESC, lender_id LIMIT 8
) UNION ALL (
    SELECT 'fall', lender_id, NULL, revenue_gap FROM gaps WHERE revenue_gap < 0 ORDER BY revenue_gap, lender_id LIMIT 10
) UNION ALL (
    SELECT 'rise', lender_id, NULL, revenue_gap FROM gaps WHERE revenue_gap > 0 ORDER BY revenue_gap DESC, lender_id LIMIT 5
) UNION ALL (
    SELECT 'pair', lender_id, affiliate_id::VARCHAR, sold_value FROM pair_drilldown
    WHERE flag OR (enough AND abs(rel_change) >= 0.25) ORDER BY sold_value DESC, lender_id, affiliate_id LIMIT 20
) UNION ALL (
    SELECT 'shift', buyer_id, metric || ':' || band, rel_change FROM buyer_mix_shifts
    WHERE scope = 'lender' AND shift <> 0 ORDER BY buyer_id, metric, band LIMIT 60
)
