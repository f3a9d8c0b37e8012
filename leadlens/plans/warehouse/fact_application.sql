-- uses: dated_applications
-- The ratio is worked out in whole ten-thousandths, because DuckDB divides decimals as doubles.
WITH units AS (
    SELECT *, (loan_amount::DECIMAL(38, 4) * 10000)::HUGEINT AS loan,
           nullif((monthly_income::DECIMAL(38, 4) * 10000)::HUGEINT, 0) AS income
    FROM dated_applications
)
SELECT application_id, lead_id, affiliate_id, state_code, post_code, employment_status, loan_purpose, monthly_income,
       loan_amount, created_utc, created_local, date_key,
       try_cast((sign(loan * income) * ((20000 * abs(loan) + abs(income)) // (2 * abs(income))))::DECIMAL(30, 0) * 0.0001
                AS DECIMAL(18, 4)) AS loan_to_income
FROM units
