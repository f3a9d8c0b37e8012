-- uses: yesterday_lenders
WITH shares AS (
    SELECT lender_id, day_sold / nullif(sum(day_sold) OVER (), 0) AS share_day,
           norm_sold / nullif(sum(norm_sold) OVER (), 0) AS share_norm,
           day_value / nullif(day_sold, 0) AS price_day, norm_value / nullif(norm_sold, 0) AS price_norm
    FROM yesterday_lenders
    WHERE day_sold + norm_sold > 0
), effects AS (
    SELECT *, (share_day - share_norm) * coalesce(price_norm, price_day) AS mix,
           coalesce(share_day * (price_day - price_norm), 0) AS price
    FROM shares
    WHERE share_day + share_norm IS NOT NULL
)
SELECT place, max(lender_id) FILTER (place < 9) AS lender_id, count(*)::INT AS lenders, sum(share_day) AS share_day,
       sum(share_norm) AS share_norm, max(price_day) FILTER (place < 9) AS price_day,
       max(price_norm) FILTER (place < 9) AS price_norm, sum(mix) AS mix_effect, sum(price) AS price_effect,
       sum(mix + price) AS impact
FROM (SELECT *, least(row_number() OVER (ORDER BY abs(mix + price) DESC, lender_id), 9)::INT AS place FROM effects)
GROUP BY place
