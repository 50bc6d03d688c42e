WITH t AS (
  SELECT DISTINCT user_id FROM user_identifiers
  WHERE upper(identifier_type) = 'NPI' AND regexp_full_match(identifier, '[0-9]{10}') AND starts_with(identifier, '78787878')
), h AS (
  SELECT u.user_id,
         CAST(coalesce(ends_with(lower(email), '@corp.example.com'), false) AS INTEGER)
       + CAST(coalesce(contains(lower(email), '_testing'), false) AS INTEGER)
       + CAST(coalesce(contains(lower(display_name), 'functional test'), false) AS INTEGER)
       + CAST(coalesce(contains(lower(username), 'rx_test_drugstore'), false) AS INTEGER)
       + CAST(t.user_id IS NOT NULL AS INTEGER) AS hits
  FROM app_users u LEFT JOIN t ON t.user_id = u.user_id
)
SELECT user_id, CAST(hits > 0 AS INTEGER) AS is_internal, CAST(hits AS INTEGER) AS rules_hit FROM h
