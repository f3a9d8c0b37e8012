-- uses: applicant_bands
WITH spread AS (
    SELECT business_date, metric, count(DISTINCT [text]) AS texts, count(DISTINCT result) AS results
    FROM applicant_bands
    GROUP BY ALL
)
SELECT business_date, metric, CASE WHEN is_category AND texts > 50 THEN '(high cardinality)' ELSE band END AS band,
       CASE WHEN results > 50 THEN '(many)' ELSE result END AS result, band_order, count(*) AS n
FROM applicant_bands JOIN spread USING (business_date, metric)
WHERE present
GROUP BY 1, 2, 3, 4, 5
