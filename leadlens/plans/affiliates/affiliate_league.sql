-- uses: recent_affiliate_rows
SELECT source, affiliate_name,
       row_number() OVER (PARTITION BY source ORDER BY sum(r.profit) DESC, affiliate_name)::INT AS place,
       sum(received)::BIGINT AS received, sum(accepted_tc)::BIGINT AS accepted_tc,
       sum(bs_extracted)::BIGINT AS bs_extracted, sum(submitted)::BIGINT AS submitted, sum(sold)::BIGINT AS sold,
       sum(decline)::BIGINT AS decline, sum(revenue) AS revenue, sum(commission) AS commission,
       sum(bs_cost) AS bs_cost, sum(profit) AS profit
FROM recent_affiliate_rows r
GROUP BY source, affiliate_name
HAVING sum(r.received) > 0
QUALIFY place <= 60
