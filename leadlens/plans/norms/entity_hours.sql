-- uses: hourly_leads, hourly_sales
-- Real traffic's hourly figures, once for each scope that they count toward.
SELECT scope, CASE scope WHEN 'lender' THEN lender_id WHEN 'tier' THEN tier_id WHEN 'affiliate' THEN affiliate_id END AS entity_id,
       affiliate_id, business_date, local_hour, 0 AS leads, 0 AS sold_leads, sold, sold_value, reached,
       reached + if(scope = 'tier', 0, filtered) AS offered
FROM (SELECT *, unnest(['total', 'lender', 'tier', 'affiliate']) AS scope FROM hourly_sales)
WHERE affiliate_id NOT IN (13, 144, 145, 162) AND lender_id NOT IN (22, 24)
UNION ALL
SELECT unnest(['total', 'affiliate']), unnest([NULL, affiliate_id]), affiliate_id, business_date, local_hour,
       leads, sold_leads, 0, 0, 0, 0
FROM hourly_leads
WHERE affiliate_id NOT IN (13, 144, 145, 162)
