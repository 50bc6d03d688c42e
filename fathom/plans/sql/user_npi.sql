WITH per AS (
  SELECT user_id, min(CASE WHEN regexp_full_match(identifier, '[0-9]{10}') THEN identifier END) AS npi, count(*) AS npi_links
  FROM user_identifiers WHERE upper(identifier_type) = 'NPI' GROUP BY user_id
)
SELECT u.user_id, p.npi, coalesce(p.npi_links, 0) AS npi_links, coalesce(starts_with(p.npi, '78787878'), false) AS test_npi
FROM app_users u LEFT JOIN per p ON p.user_id = u.user_id
