-- uses: dated_applications
-- The rows of the repeat-applicant export, with the lead id in place of its pseudonym.
SELECT lead_id, row_number() OVER person, local_date, affiliate_id, local_date - lag(local_date) OVER person,
       accept_count > 0, count(*) FILTER (accept_count > 0) OVER person - (accept_count > 0)::INT
FROM dated_applications
WHERE lead_id IS NOT NULL AND created_utc IS NOT NULL
WINDOW person AS (PARTITION BY lead_id ORDER BY created_utc, application_id)
