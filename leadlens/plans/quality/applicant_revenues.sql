-- uses: readable_applicants, ping_log
-- What each offered applicant earned, which the value score learns to predict.
SELECT metric_id, a.business_date, sum(if(is_excluded, 0, earned))
FROM readable_applicants a JOIN ping_log USING (application_id)
GROUP BY ALL
