WITH src AS (
  SELECT creator_user_id, lower(rtrim(revenue_source, ' ')) AS s FROM user_requests
  WHERE creator_user_id IS NOT NULL AND lower(rtrim(revenue_source, ' ')) IN ('ehr', 'ltc integration', 'easybuttonmsg', 'easybutton', 'pharmacy', 'physician')
), rev AS (
  SELECT creator_user_id,
         max(CASE WHEN s = 'ehr' THEN 1 ELSE 0 END) AS ehr,
         max(CASE WHEN s = 'ltc integration' THEN 1 ELSE 0 END) AS ltc_integration,
         max(CASE WHEN s = 'easybuttonmsg' THEN 1 ELSE 0 END) AS easybuttonmsg,
         max(CASE WHEN s = 'easybutton' THEN 1 ELSE 0 END) AS easybutton,
         max(CASE WHEN s = 'pharmacy' THEN 1 ELSE 0 END) AS pharmacy,
         max(CASE WHEN s = 'physician' THEN 1 ELSE 0 END) AS physician
  FROM src GROUP BY creator_user_id
), revcat AS (
  SELECT *, CASE WHEN ehr = 1 THEN 'EHR' WHEN ltc_integration = 1 THEN 'LTC Integration' WHEN easybuttonmsg = 1 THEN 'EasyButtonMsg'
                 WHEN easybutton = 1 THEN 'EasyButton' WHEN pharmacy = 1 THEN 'Pharmacy' WHEN physician = 1 THEN 'Physician' END AS user_category
  FROM rev
), ids AS (
  SELECT user_id,
         CASE WHEN bool_or(upper(identifier_type) IN ('NPI', 'NCPDP')) THEN 'PriorAuthPlus'
              WHEN bool_or(starts_with(upper(identifier_type), 'NN')) THEN 'Navinet'
              WHEN bool_or(starts_with(upper(identifier_type), 'EPOC')) THEN 'ePocrates' END AS id_category
  FROM user_identifiers GROUP BY user_id
), pre AS (
  SELECT u.user_id, coalesce(replace(CAST(u.user_type AS VARCHAR), '8', 'Retail Pharmacy'), 'Unknown') AS user_type_name,
         coalesce(i.id_category, r.user_category) AS category,
         CASE WHEN i.id_category IS NOT NULL THEN 1 WHEN r.user_category IS NOT NULL THEN 2 END AS rule
  FROM app_users u LEFT JOIN ids i ON i.user_id = u.user_id LEFT JOIN revcat r ON r.creator_user_id = u.user_id
)
SELECT user_id, coalesce(category, CASE WHEN contains(user_type_name, 'Pharmacy') OR user_type_name = '8' THEN 'Pharmacy' ELSE 'Physician' END) AS category,
       category IS NULL AS defaulted
FROM pre
