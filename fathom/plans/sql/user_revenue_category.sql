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
)
SELECT creator_user_id, ehr, ltc_integration, easybuttonmsg, easybutton, pharmacy, physician, user_category FROM revcat
