-- uses: stated_totals
SELECT source, step, sum(n)::BIGINT AS leads, 100 * sum(n) / nullif(sum(base), 0) AS pct_of_received
FROM (
    UNPIVOT (
        SELECT feed AS source, received AS base, received, accepted_tc, bs_extracted, submitted, sold, decline,
               redirect, duplicate, funded
        FROM stated_totals
        WHERE feed IN ('external', 'internal') AND business_date BETWEEN '2026-09-14' AND '2026-10-13'
    ) ON COLUMNS(* EXCLUDE (source, base)) INTO NAME step VALUE n
)
GROUP BY ALL
