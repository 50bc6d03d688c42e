WITH emails AS (
  SELECT user_id, email FROM user_updates WHERE lower(trim(op, ' ')) = 'upsert' AND regexp_matches(email, '[^ ]')
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY changed_at DESC, update_id DESC) = 1
), zips AS (
  SELECT user_id, zip FROM user_updates WHERE lower(trim(op, ' ')) = 'upsert' AND length(regexp_replace(zip, '[^0-9]', '', 'g')) >= 5
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY changed_at DESC, update_id DESC) = 1
), office_phones AS (
  SELECT user_id, office_phone FROM user_updates WHERE lower(trim(op, ' ')) = 'upsert' AND length(regexp_replace(office_phone, '[^0-9]', '', 'g')) >= 10
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY changed_at DESC, update_id DESC) = 1
)
, marked AS (
  SELECT u.*, e.email AS new_email, z.zip AS new_zip, p.office_phone AS new_phone,
         e.email IS NOT NULL AND NOT coalesce(regexp_matches(u.email, '[^ ]'), false) AS take_email,
         z.zip IS NOT NULL AND NOT coalesce(length(regexp_replace(u.zip, '[^0-9]', '', 'g')) >= 5, false) AS take_zip,
         p.office_phone IS NOT NULL AND NOT coalesce(length(regexp_replace(u.office_phone, '[^0-9]', '', 'g')) >= 10, false) AS take_phone
  FROM (SELECT DISTINCT * FROM app_users) u LEFT JOIN emails e USING (user_id) LEFT JOIN zips z USING (user_id) LEFT JOIN office_phones p USING (user_id)
)
SELECT user_id, CASE WHEN take_email THEN new_email ELSE email END AS email, CASE WHEN take_zip THEN new_zip ELSE zip END AS zip,
       CASE WHEN take_phone THEN new_phone ELSE office_phone END AS office_phone,
       list_filter([CASE WHEN take_email THEN 'email' END, CASE WHEN take_phone THEN 'office_phone' END, CASE WHEN take_zip THEN 'zip' END],
                   lambda x: x IS NOT NULL) AS filled
FROM marked
