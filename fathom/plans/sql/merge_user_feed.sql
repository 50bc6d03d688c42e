WITH feed AS (
  SELECT DISTINCT * FROM user_updates
), latest AS (
  SELECT * FROM (
    SELECT *, lower(trim(op, ' ')) AS nop,
           row_number() OVER (PARTITION BY user_id ORDER BY changed_at DESC, update_id DESC) AS rn
    FROM feed WHERE lower(trim(op, ' ')) IN ('upsert', 'delete')
  ) WHERE rn = 1
)
SELECT coalesce(u.user_id, l.user_id) AS user_id,
       CASE WHEN l.user_id IS NOT NULL THEN l.display_name ELSE u.display_name END AS display_name,
       CASE WHEN l.user_id IS NOT NULL THEN l.organization_name ELSE u.organization_name END AS organization_name,
       CASE WHEN l.user_id IS NOT NULL THEN l.user_type ELSE u.user_type END AS user_type,
       CASE WHEN l.user_id IS NOT NULL THEN l.state ELSE u.state END AS state,
       CASE WHEN l.user_id IS NOT NULL THEN l.zip ELSE u.zip END AS zip,
       CASE WHEN l.user_id IS NOT NULL THEN l.email ELSE u.email END AS email,
       CASE WHEN l.user_id IS NOT NULL THEN l.office_phone ELSE u.office_phone END AS office_phone,
       CASE WHEN l.user_id IS NOT NULL THEN l.deleted ELSE u.deleted END AS deleted
FROM app_users u FULL OUTER JOIN latest l ON l.user_id = u.user_id
WHERE NOT coalesce(u.user_id IS NOT NULL AND l.nop = 'delete', false)
  AND NOT coalesce(u.user_id IS NULL AND l.nop <> 'upsert', false)
