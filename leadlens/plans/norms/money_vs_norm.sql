-- uses: daily_money, norm_days
WITH calendar AS (
    SELECT source, DATE '2026-09-14' + unnest(range(31))::INT AS business_date FROM unnest(['external', 'internal']) s(source)
), typical AS (
    SELECT source, target_date AS business_date, count(*) AS n, avg(revenue) AS norm_revenue, avg(bs_cost) AS norm_bs_cost,
           avg(adword_spent) AS norm_adword_spent, avg(profit) AS norm_profit
    FROM daily_money m JOIN norm_days ON norm_date = m.business_date
    WHERE ladder = 'hourly' AND NOT is_live
    GROUP BY source, target_date
)
SELECT source, business_date, is_live, revenue, bs_cost, adword_spent, profit, coalesce(n, 0)::INT AS days_in_norm,
       norm_revenue, norm_bs_cost, norm_adword_spent, norm_profit
FROM calendar LEFT JOIN daily_money USING (source, business_date) LEFT JOIN typical USING (source, business_date)
