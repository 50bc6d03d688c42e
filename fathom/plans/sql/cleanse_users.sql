WITH staged AS (
  SELECT user_id, username, display_name,
         CASE WHEN rtrim(organization_name, ' ') = '' OR organization_name IS NULL THEN 'Unknown' ELSE organization_name END AS organization_name,
         coalesce(replace(CAST(user_type AS VARCHAR), '8', 'Retail Pharmacy'), 'Unknown') AS user_type_name,
         CASE WHEN rtrim(street, ' ') = '' OR street IS NULL THEN 'Unknown' ELSE street END AS street,
         CASE WHEN rtrim(city, ' ') = '' OR city IS NULL THEN 'Unknown' ELSE city END AS city,
         CASE WHEN rtrim(state, ' ') = '' OR state IS NULL THEN 'Unknown' ELSE state END AS state,
         coalesce(nullif(regexp_replace(zip, '[^0-9]', '', 'g'), ''), 'Unknown') AS zip,
         CASE WHEN rtrim(email, ' ') = '' OR email IS NULL THEN 'Unknown' ELSE email END AS email,
         coalesce(nullif(regexp_replace(office_phone, '[^0-9]', '', 'g'), ''), 'Unknown') AS phone,
         coalesce(nullif(regexp_replace(office_fax, '[^0-9]', '', 'g'), ''), 'Unknown') AS fax,
         CASE WHEN rtrim(referral_source, ' ') = '' OR referral_source IS NULL THEN 'Unknown' ELSE referral_source END AS referral_source,
         trim(referral_type, ' ') AS referral_type, trim(software_vendor, ' ') AS software_vendor,
         deleted, created_on, CASE WHEN deleted THEN deleted_on END AS deleted_on
  FROM app_users
)
SELECT * FROM staged
