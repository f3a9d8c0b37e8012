-- uses: listed_tier_rows
WITH days AS (SELECT * FROM listed_tier_rows WHERE business_date BETWEEN '2026-09-09' AND '2026-10-13'),
tiers AS (
    SELECT tier_id, min(business_date) FILTER (processed > 0) AS first_offer,
           max(business_date) FILTER (processed > 0) AS last_offer,
           sum(if(business_date < '2026-10-07', accepted, 0)) >= 14
               AND sum(if(business_date >= '2026-10-07', accepted, 0)) = 0
               AND sum(if(business_date >= '2026-10-07', processed, 0)) > 0 AS stopped
    FROM days
    GROUP BY tier_id
), found(tier_id, rule, event, since_date, opens, closes) AS (
    SELECT tier_id, 1, 'new tier', first_offer, first_offer, DATE '2026-10-13' FROM tiers WHERE first_offer >= '2026-09-30'
    UNION ALL SELECT tier_id, 2, 'offered nothing', last_offer + 1, greatest(last_offer - 13, DATE '2026-09-09'), last_offer
              FROM tiers WHERE last_offer <= '2026-10-08'
    UNION ALL SELECT tier_id, 3, 'stopped buying', DATE '2026-10-07', DATE '2026-09-09', DATE '2026-10-06'
              FROM tiers WHERE stopped
)
SELECT tier_id, lender_id, event, since_date, sum(processed) / (closes - opens + 1) AS offered_per_day,
       sum(accepted) / (closes - opens + 1) AS bought_per_day, sum(revenue)::DOUBLE / (closes - opens + 1) AS revenue_per_day
FROM (SELECT * FROM found QUALIFY rule = min(rule) OVER (PARTITION BY tier_id)) JOIN days USING (tier_id)
WHERE business_date BETWEEN opens AND closes
GROUP BY tier_id, lender_id, event, since_date, opens, closes
