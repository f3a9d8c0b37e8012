-- uses: report_parts, ping_log
WITH figures AS (
    SELECT business_date, feed, part = 'totals' AS in_total, part = 'item' AS in_detail,
           if(feed = 'tiers', sent, received) AS volume, if(feed = 'tiers', accepted, sold) AS sold, revenue AS money
    FROM report_parts
    WHERE purpose = 'daily'
    UNION ALL
    SELECT business_date, 'pings', true, local_hour IS NOT NULL, is_reached::INT, is_sold::INT, earned FROM ping_log
)
SELECT business_date, feed, sum(if(in_total, volume, 0))::BIGINT AS total_volume,
       sum(if(in_total, sold, 0))::BIGINT AS total_sold, sum(if(in_total, money, 0)) AS total_money,
       sum(if(in_detail, volume, 0))::BIGINT AS detail_volume, sum(if(in_detail, sold, 0))::BIGINT AS detail_sold,
       sum(if(in_detail, money, 0)) AS detail_money
FROM figures
GROUP BY ALL
