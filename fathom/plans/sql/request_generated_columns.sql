SELECT request_id, created_at, CAST(year(created_at) AS INTEGER) AS created_year, CAST(created_at AS DATE) AS created_date,
       coalesce(starts_with(lower(api_client), 'relayh'), false) AS relay
FROM user_requests
