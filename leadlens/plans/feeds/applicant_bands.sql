-- uses: readable_applicants, band_limits
-- One row per readable applicant and metric, with its band; `present` is false where the key is absent.
WITH metrics AS (
    SELECT a.*, unnest(list_concat(
        (SELECT list(DISTINCT metric) FROM band_limits),
        ['EmploymentStatus', 'TimeAtEmployer', 'HasPrimaryIncomeSource', 'IsAustralianResident'])) AS metric
    FROM readable_applicants a
), found AS (
    SELECT metric_id, business_date, application_id, affiliate_id, result, metric,
           metric NOT IN (SELECT metric FROM band_limits) AS is_category,
           metric NOT IN ('HasPrimaryIncomeSource', 'IsAustralianResident') AS is_split,
           CASE WHEN metric = 'WagesAndCentrelinkMonthly'
                THEN coalesce(json_extract(j, 'WageAndCenterlinkMonthly'), json_extract(j, 'WagesAndCentrelinkMonthly'),
                              json_extract(j, 'WageAndCentrelinkMonthly'), json_extract(j, 'WageAndCentrlinkMonthly'),
                              json_extract(j, 'CentrelinkMonthly'), json_extract(j, 'CenterlinkMonthly'))
                ELSE json_extract(j, metric) END AS v
    FROM metrics
), typed AS (
    SELECT * EXCLUDE (v), v IS NOT NULL AS present,
           CASE v::VARCHAR WHEN 'true' THEN 'True' WHEN 'false' THEN 'False' ELSE v ->> '$' END AS text,
           CASE WHEN json_type(v) <> 'VARCHAR' OR regexp_full_match(v ->> '$', '[+-]?(\d+\.?\d*|\.\d+)')
                THEN try_cast(v ->> '$' AS DOUBLE) END AS number
    FROM found
)
SELECT t.*, coalesce(CASE WHEN is_category THEN text ELSE b.band END, 'unknown') AS band,
       CASE WHEN is_category THEN 0 ELSE coalesce(b.band_order, 99) END::INT AS band_order
FROM typed t LEFT JOIN band_limits b ON b.metric = t.metric AND t.number >= b.low AND t.number < b.high
