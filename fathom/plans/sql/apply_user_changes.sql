WITH feed AS (
  SELECT DISTINCT * FROM user_updates
), latest AS (
  SELECT * FROM (
    SELECT *, lower(trim(op, ' ')) AS nop,
           row_number() OVER (PARTITION BY user_id ORDER BY changed_at DESC, update_id DESC) AS rn
    FROM feed WHERE lower(trim(op, ' ')) IN ('upsert')
  ) WHERE rn = 1
)
SELECT coalesce(u.user_id, l.user_id) AS user_id,
       CASE WHEN l.user_id IS NOT NULL AND (u.user_id IS NULL OR (nullif(rtrim(u.display_name, ' '), '') IS DISTINCT FROM nullif(rtrim(l.display_name, ' '), '')
          OR nullif(rtrim(u.organization_name, ' '), '') IS DISTINCT FROM nullif(rtrim(l.organization_name, ' '), '')
          OR u.user_type IS DISTINCT FROM l.user_type
          OR nullif(rtrim(u.state, ' '), '') IS DISTINCT FROM nullif(rtrim(l.state, ' '), '')
          OR nullif(rtrim(u.zip, ' '), '') IS DISTINCT FROM nullif(rtrim(l.zip, ' '), '')
          OR nullif(rtrim(u.email, ' '), '') IS DISTINCT FROM nullif(rtrim(l.email, ' '), '')
          OR nullif(rtrim(u.office_phone, ' '), '') IS DISTINCT FROM nullif(rtrim(l.office_phone, ' '), '')
          OR u.deleted IS DISTINCT FROM l.deleted)) THEN l.display_name ELSE u.display_name END AS display_name,
       CASE WHEN l.user_id IS NOT NULL AND (u.user_id IS NULL OR (nullif(rtrim(u.display_name, ' '), '') IS DISTINCT FROM nullif(rtrim(l.display_name, ' '), '')
          OR nullif(rtrim(u.organization_name, ' '), '') IS DISTINCT FROM nullif(rtrim(l.organization_name, ' '), '')
          OR u.user_type IS DISTINCT FROM l.user_type
          OR nullif(rtrim(u.state, ' '), '') IS DISTINCT FROM nullif(rtrim(l.state, ' '), '')
          OR nullif(rtrim(u.zip, ' '), '') IS DISTINCT FROM nullif(rtrim(l.zip, ' '), '')
          OR nullif(rtrim(u.email, ' '), '') IS DISTINCT FROM nullif(rtrim(l.email, ' '), '')
          OR nullif(rtrim(u.office_phone, ' '), '') IS DISTINCT FROM nullif(rtrim(l.office_phone, ' '), '')
          OR u.deleted IS DISTINCT FROM l.deleted)) THEN l.organization_name ELSE u.organization_name END AS organization_name,
       CASE WHEN l.user_id IS NOT NULL AND (u.user_id IS NULL OR (nullif(rtrim(u.display_name, ' '), '') IS DISTINCT FROM nullif(rtrim(l.display_name, ' '), '')
          OR nullif(rtrim(u.organization_name, ' '), '') IS DISTINCT FROM nullif(rtrim(l.organization_name, ' '), '')
          OR u.user_type IS DISTINCT FROM l.user_type
          OR nullif(rtrim(u.state, ' '), '') IS DISTINCT FROM nullif(rtrim(l.state, ' '), '')
          OR nullif(rtrim(u.zip, ' '), '') IS DISTINCT FROM nullif(rtrim(l.zip, ' '), '')
          OR nullif(rtrim(u.email, ' '), '') IS DISTINCT FROM nullif(rtrim(l.email, ' '), '')
          OR nullif(rtrim(u.office_phone, ' '), '') IS DISTINCT FROM nullif(rtrim(l.office_phone, ' '), '')
          OR u.deleted IS DISTINCT FROM l.deleted)) THEN l.user_type ELSE u.user_type END AS user_type,
       CASE WHEN l.user_id IS NOT NULL AND (u.user_id IS NULL OR (nullif(rtrim(u.display_name, ' '), '') IS DISTINCT FROM nullif(rtrim(l.display_name, ' '), '')
          OR nullif(rtrim(u.organization_name, ' '), '') IS DISTINCT FROM nullif(rtrim(l.organization_name, ' '), '')
          OR u.user_type IS DISTINCT FROM l.user_type
          OR nullif(rtrim(u.state, ' '), '') IS DISTINCT FROM nullif(rtrim(l.state, ' '), '')
          OR nullif(rtrim(u.zip, ' '), '') IS DISTINCT FROM nullif(rtrim(l.zip, ' '), '')
          OR nullif(rtrim(u.email, ' '), '') IS DISTINCT FROM nullif(rtrim(l.email, ' '), '')
          OR nullif(rtrim(u.office_phone, ' '), '') IS DISTINCT FROM nullif(rtrim(l.office_phone, ' '), '')
          OR u.deleted IS DISTINCT FROM l.deleted)) THEN l.state ELSE u.state END AS state,
       CASE WHEN l.user_id IS NOT NULL AND (u.user_id IS NULL OR (nullif(rtrim(u.display_name, ' '), '') IS DISTINCT FROM nullif(rtrim(l.display_name, ' '), '')
          OR nullif(rtrim(u.organization_name, ' '), '') IS DISTINCT FROM nullif(rtrim(l.organization_name, ' '), '')
          OR u.user_type IS DISTINCT FROM l.user_type
          OR nullif(rtrim(u.state, ' '), '') IS DISTINCT FROM nullif(rtrim(l.state, ' '), '')
          OR nullif(rtrim(u.zip, ' '), '') IS DISTINCT FROM nullif(rtrim(l.zip, ' '), '')
          OR nullif(rtrim(u.email, ' '), '') IS DISTINCT FROM nullif(rtrim(l.email, ' '), '')
          OR nullif(rtrim(u.office_phone, ' '), '') IS DISTINCT FROM nullif(rtrim(l.office_phone, ' '), '')
          OR u.deleted IS DISTINCT FROM l.deleted)) THEN l.zip ELSE u.zip END AS zip,
       CASE WHEN l.user_id IS NOT NULL AND (u.user_id IS NULL OR (nullif(rtrim(u.display_name, ' '), '') IS DISTINCT FROM nullif(rtrim(l.display_name, ' '), '')
          OR nullif(rtrim(u.organization_name, ' '), '') IS DISTINCT FROM nullif(rtrim(l.organization_name, ' '), '')
          OR u.user_type IS DISTINCT FROM l.user_type
          OR nullif(rtrim(u.state, ' '), '') IS DISTINCT FROM nullif(rtrim(l.state, ' '), '')
          OR nullif(rtrim(u.zip, ' '), '') IS DISTINCT FROM nullif(rtrim(l.zip, ' '), '')
          OR nullif(rtrim(u.email, ' '), '') IS DISTINCT FROM nullif(rtrim(l.email, ' '), '')
          OR nullif(rtrim(u.office_phone, ' '), '') IS DISTINCT FROM nullif(rtrim(l.office_phone, ' '), '')
          OR u.deleted IS DISTINCT FROM l.deleted)) THEN l.email ELSE u.email END AS email,
       CASE WHEN l.user_id IS NOT NULL AND (u.user_id IS NULL OR (nullif(rtrim(u.display_name, ' '), '') IS DISTINCT FROM nullif(rtrim(l.display_name, ' '), '')
          OR nullif(rtrim(u.organization_name, ' '), '') IS DISTINCT FROM nullif(rtrim(l.organization_name, ' '), '')
          OR u.user_type IS DISTINCT FROM l.user_type
          OR nullif(rtrim(u.state, ' '), '') IS DISTINCT FROM nullif(rtrim(l.state, ' '), '')
          OR nullif(rtrim(u.zip, ' '), '') IS DISTINCT FROM nullif(rtrim(l.zip, ' '), '')
          OR nullif(rtrim(u.email, ' '), '') IS DISTINCT FROM nullif(rtrim(l.email, ' '), '')
          OR nullif(rtrim(u.office_phone, ' '), '') IS DISTINCT FROM nullif(rtrim(l.office_phone, ' '), '')
          OR u.deleted IS DISTINCT FROM l.deleted)) THEN l.office_phone ELSE u.office_phone END AS office_phone,
       CASE WHEN l.user_id IS NOT NULL AND (u.user_id IS NULL OR (nullif(rtrim(u.display_name, ' '), '') IS DISTINCT FROM nullif(rtrim(l.display_name, ' '), '')
          OR nullif(rtrim(u.organization_name, ' '), '') IS DISTINCT FROM nullif(rtrim(l.organization_name, ' '), '')
          OR u.user_type IS DISTINCT FROM l.user_type
          OR nullif(rtrim(u.state, ' '), '') IS DISTINCT FROM nullif(rtrim(l.state, ' '), '')
          OR nullif(rtrim(u.zip, ' '), '') IS DISTINCT FROM nullif(rtrim(l.zip, ' '), '')
          OR nullif(rtrim(u.email, ' '), '') IS DISTINCT FROM nullif(rtrim(l.email, ' '), '')
          OR nullif(rtrim(u.office_phone, ' '), '') IS DISTINCT FROM nullif(rtrim(l.office_phone, ' '), '')
          OR u.deleted IS DISTINCT FROM l.deleted)) THEN l.deleted ELSE u.deleted END AS deleted,
       CASE WHEN u.user_id IS NULL THEN 'inserted' WHEN l.user_id IS NOT NULL AND (nullif(rtrim(u.display_name, ' '), '') IS DISTINCT FROM nullif(rtrim(l.display_name, ' '), '')
          OR nullif(rtrim(u.organization_name, ' '), '') IS DISTINCT FROM nullif(rtrim(l.organization_name, ' '), '')
          OR u.user_type IS DISTINCT FROM l.user_type
          OR nullif(rtrim(u.state, ' '), '') IS DISTINCT FROM nullif(rtrim(l.state, ' '), '')
          OR nullif(rtrim(u.zip, ' '), '') IS DISTINCT FROM nullif(rtrim(l.zip, ' '), '')
          OR nullif(rtrim(u.email, ' '), '') IS DISTINCT FROM nullif(rtrim(l.email, ' '), '')
          OR nullif(rtrim(u.office_phone, ' '), '') IS DISTINCT FROM nullif(rtrim(l.office_phone, ' '), '')
          OR u.deleted IS DISTINCT FROM l.deleted) THEN 'updated' ELSE 'unchanged' END AS action
FROM app_users u FULL OUTER JOIN latest l ON l.user_id = u.user_id
