-- uses: filled_columns
SELECT table_name, column_name,
       CASE WHEN regexp_matches(bare_name, 'bsb|sortcode|accountnum|accountno|acct|iban|swift|cardnum|cvv|bankaccount')
                THEN 'BANKING'
            WHEN regexp_matches(bare_name, 'tfn|medicare|passport|licen|ssn|nationalid|dob|birth') THEN 'IDENTITY'
            WHEN regexp_matches(bare_name, 'password|passwd|secret|token|apikey|hash|salt') THEN 'CREDENTIAL'
            WHEN regexp_matches(bare_name, 'email|phone|mobile|address|postcode|surname|lastname|firstname|fullname')
                THEN 'CONTACT/PII' END AS category,
       filled_rows, table_rows
FROM filled_columns
WHERE category IS NOT NULL
