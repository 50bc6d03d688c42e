-- For every user and every time at which something changed, the state that held from then on; equal neighbours are one version.
WITH feed AS (SELECT DISTINCT * REPLACE (lower(trim(op)) AS op) FROM user_updates WHERE lower(trim(op)) IN ('upsert', 'delete')),
newest AS (SELECT * FROM feed QUALIFY row_number() OVER (PARTITION BY user_id, changed_at ORDER BY update_id DESC) = 1),
states AS (
  SELECT user_id, CAST(NULL AS TIMESTAMPTZ) AS valid_from, true AS there,
         {'a': display_name, 'b': organization_name, 'c': user_type, 'd': state, 'e': zip, 'f': email, 'g': office_phone, 'h': deleted} AS v FROM app_users
  UNION ALL
  SELECT user_id, changed_at, op = 'upsert',
         CASE WHEN op = 'upsert' THEN {'a': display_name, 'b': organization_name, 'c': user_type, 'd': state, 'e': zip, 'f': email, 'g': office_phone, 'h': deleted} END FROM newest
), marked AS (
  SELECT *, coalesce(lag(there) OVER w, false) AS was_there, lag(v) OVER w AS old FROM states WINDOW w AS (PARTITION BY user_id ORDER BY valid_from NULLS FIRST)
), starts AS (SELECT * FROM marked WHERE there <> was_there OR (there AND v IS DISTINCT FROM old)),
ended AS (SELECT *, lead(valid_from) OVER (PARTITION BY user_id ORDER BY valid_from NULLS FIRST) AS valid_to FROM starts)
SELECT user_id, v.a AS display_name, v.b AS organization_name, v.c AS user_type, v.d AS state, v.e AS zip, v.f AS email, v.g AS office_phone, v.h AS deleted, valid_from, valid_to
FROM ended WHERE there
