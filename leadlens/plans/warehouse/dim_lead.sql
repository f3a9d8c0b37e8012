SELECT lead_id, state_code, city, created_utc,
       timezone('Australia/Sydney', timezone('UTC', created_utc)) AS created_local,
       strftime(created_local, '%Y%m%d')::INT AS date_key
FROM leads
