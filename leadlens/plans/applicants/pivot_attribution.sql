WITH latest AS (
    SELECT application_id, lower(rtrim(field_name, ' ')) AS name, field_value AS v
    FROM custom_values
    WHERE application_id IS NOT NULL
      AND name IN ('utmsource', 'utmmedium', 'utmcampaign', 'sitesource', 'cmpid', 'crtv', 'adgrp', 'kw', 'mt',
                   'inexcessivedebt', 'isdirectdeposit')
    QUALIFY row_number() OVER (PARTITION BY application_id, name ORDER BY field_value IS NULL, value_id DESC) = 1
)
SELECT application_id, max(v) FILTER (name = 'utmsource') AS utm_source, max(v) FILTER (name = 'utmmedium') AS utm_medium,
       max(v) FILTER (name = 'utmcampaign') AS utm_campaign, max(v) FILTER (name = 'sitesource') AS site_source,
       max(v) FILTER (name = 'cmpid') AS cmpid, max(v) FILTER (name = 'crtv') AS crtv,
       max(v) FILTER (name = 'adgrp') AS adgrp, max(v) FILTER (name = 'kw') AS kw, max(v) FILTER (name = 'mt') AS mt,
       max(v) FILTER (name = 'inexcessivedebt') AS in_excessive_debt,
       max(v) FILTER (name = 'isdirectdeposit') AS is_direct_deposit
FROM latest
GROUP BY application_id
