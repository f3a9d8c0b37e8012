-- uses: buyer_counts
SELECT scope, buyer_id, business_date, metric, band, sum(n)::BIGINT AS offered,
       sum(if(result = 'Sold', n, 0))::BIGINT AS bought
FROM buyer_counts
GROUP BY ALL
