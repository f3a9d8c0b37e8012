-- uses: newest_reports
-- The figures of each such report's totals, and of each of its items.
WITH parts AS (
    SELECT fetch_id, purpose, feed, business_date, 'totals' AS part, report::JSON AS j FROM newest_reports
    UNION ALL
    SELECT fetch_id, purpose, feed, business_date, 'item', unnest(json_extract(report, '$.Items[*]')) FROM newest_reports
)
SELECT fetch_id, purpose, feed, business_date, part,
       coalesce(try_cast(j ->> 'LenderTierId' AS BIGINT), 0) AS tier_id,
       j ->> 'LenderTierName' AS tier_name,
       j ->> 'AffiliateName' AS affiliate_name,
       try_cast(regexp_extract(j ->> 'AffiliateName', '\((\d+)\)\s*$', 1) AS BIGINT) AS affiliate_id,
       coalesce(try_cast(j ->> 'TotalIgnored' AS BIGINT), 0) AS ignored,
       coalesce(try_cast(coalesce(j ->> 'TotalProccessed', j ->> 'TotalProcessed') AS BIGINT), 0) AS processed,
       coalesce(try_cast(j ->> 'TotalSent' AS BIGINT), 0) AS sent,
       coalesce(try_cast(j ->> 'TotalAccepted' AS BIGINT), 0) AS accepted,
       coalesce(try_cast(j ->> 'TotalBlacklist' AS BIGINT), 0) AS blacklist,
       coalesce(try_cast(j ->> 'TotalRedirect' AS BIGINT), 0) AS redirect,
       coalesce(try_cast(j ->> 'TotalReceived' AS BIGINT), 0) AS received,
       coalesce(try_cast(j ->> 'TotalAcceptedTC' AS BIGINT), 0) AS accepted_tc,
       coalesce(try_cast(j ->> 'TotalBsRefreshed' AS BIGINT), 0) AS bs_refreshed,
       coalesce(try_cast(j ->> 'TotalDuplicate' AS BIGINT), 0) AS duplicate,
       coalesce(try_cast(j ->> 'TotalBsExtracted' AS BIGINT), 0) AS bs_extracted,
       coalesce(try_cast(j ->> 'TotalSubmitted' AS BIGINT), 0) AS submitted,
       coalesce(try_cast(j ->> 'TotalSold' AS BIGINT), 0) AS sold,
       coalesce(try_cast(j ->> 'TotalDecline' AS BIGINT), 0) AS decline,
       coalesce(try_cast(j ->> 'TotalFunded' AS BIGINT), 0) AS funded,
       coalesce(try_cast(j ->> 'ExtraIncome' AS DECIMAL(18, 6)), 0) AS extra_income,
       coalesce(try_cast(j ->> 'TotalRevenue' AS DECIMAL(18, 6)), 0) AS revenue,
       coalesce(try_cast(j ->> 'TotalCommission' AS DECIMAL(18, 6)), 0) AS commission,
       coalesce(try_cast(j ->> 'TotalProfit' AS DECIMAL(18, 6)), 0) AS profit,
       coalesce(try_cast(j ->> 'TotalBlacklistPrice' AS DECIMAL(18, 6)), 0) AS blacklist_price,
       coalesce(try_cast(coalesce(j ->> 'TotalBSCost', j ->> 'TotalBsCost') AS DECIMAL(18, 6)), 0) AS bs_cost,
       coalesce(try_cast(j ->> 'TotalFinalCommission' AS DECIMAL(18, 6)), 0) AS final_commission,
       coalesce(try_cast(j ->> 'TotalFinalProfit' AS DECIMAL(18, 6)), 0) AS final_profit,
       coalesce(try_cast(j ->> 'TotalAdwordSpent' AS DECIMAL(18, 6)), 0) AS adword_spent
FROM parts
