-- uses: collect_affiliate_reports
-- Own traffic's money per day, if any of it was paid for; `age` is 1 on the latest day.
SELECT *, row_number() OVER (ORDER BY business_date DESC) AS age
FROM (
    SELECT business_date, sum(adword_spent)::DOUBLE AS spend, sum(revenue)::DOUBLE AS revenue, sum(profit)::DOUBLE AS profit
    FROM collect_affiliate_reports
    WHERE source = 'internal' AND business_date BETWEEN '2026-09-14' AND '2026-10-13'
    GROUP BY ALL
)
QUALIFY bool_or(spend <> 0) OVER ()
