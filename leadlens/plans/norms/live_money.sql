-- uses: report_parts
-- Each day's newest live readings, summed over their real items.
SELECT r.business_date, r.feed AS source, coalesce(sum(received), 0)::BIGINT AS received,
       coalesce(sum(sold), 0)::BIGINT AS sold, coalesce(sum(revenue), 0) AS revenue, coalesce(sum(bs_cost), 0) AS bs_cost,
       coalesce(sum(adword_spent), 0) AS adword_spent, coalesce(sum(profit), 0) AS profit,
       max(fetched_utc) AS collected_utc, count(DISTINCT r.fetch_id) AS shards
FROM newest_reports r
LEFT JOIN report_parts p ON p.fetch_id = r.fetch_id AND part = 'item' AND coalesce(affiliate_id, 0) NOT IN (13, 144, 145, 162)
WHERE r.purpose = 'live' AND r.feed IN ('external', 'internal')
GROUP BY ALL
