-- uses: dated_applications
-- The 30 days that end on the latest day with an application.
SELECT latest - unnest(range(30))::INT AS local_date FROM (SELECT max(local_date) AS latest FROM dated_applications)
