-- uses: filled_columns
SELECT table_name, column_name,
       CASE WHEN column_name IN ('first_name', 'last_name', 'email', 'mobile_number', 'date_of_birth', 'employer_name',
                                 'password', 'provider_secret_key', 'contact_name') THEN 'blocked'
            WHEN column_name IN ('ip_address', 'user_agent') THEN 'restricted' ELSE 'open' END AS guard_class,
       guard_class = 'open' OR column_name = 'user_agent' AS copied, filled_rows
FROM filled_columns
WHERE table_name <> 'accepts'
