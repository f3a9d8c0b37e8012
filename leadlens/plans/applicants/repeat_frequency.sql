-- uses: dated_applications
WITH people AS (
    SELECT count(*) AS n, count(*) FILTER (accept_count > 0) AS sales
    FROM dated_applications
    WHERE lead_id IS NOT NULL
    GROUP BY lead_id
), bands(times_applied, band_order, low, high) AS (
    VALUES ('1', 0, 1, 1), ('2', 1, 2, 2), ('3-5', 2, 3, 5), ('6-10', 3, 6, 10), ('11-50', 4, 11, 50), ('51+', 5, 51, NULL)
)
SELECT times_applied, band_order, count(*) AS leads, count(*) FILTER (sales > 0) AS leads_sold,
       sum(n)::BIGINT AS applications, sum(sales)::BIGINT AS sold, sum(sales) / sum(n) AS sold_rate
FROM people JOIN bands ON n BETWEEN low AND coalesce(high, n)
GROUP BY times_applied, band_order
