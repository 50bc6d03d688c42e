-- The stored users after a run on 1 April and one on 1 May, and what the second run did to each.
WITH feed AS (
  SELECT DISTINCT * REPLACE (lower(trim(op)) AS op) FROM user_updates
),
runs AS (
  SELECT * FROM (VALUES (1, TIMESTAMPTZ '2026-04-01 00:00:00+00'), (2, TIMESTAMPTZ '2026-05-01 00:00:00+00')) AS t(run, cut_off)
),
newest AS (
  SELECT run, f.* FROM runs, feed f
  WHERE op IN ('upsert', 'delete') AND changed_at <= cut_off
  QUALIFY row_number() OVER (PARTITION BY run, user_id ORDER BY changed_at DESC, update_id DESC) = 1
),
members AS (
  SELECT r.run, u.user_id, u.display_name, u.organization_name, u.user_type, u.state, u.zip, u.email, u.office_phone, u.deleted
  FROM runs r, app_users u WHERE NOT EXISTS (SELECT 1 FROM newest n WHERE n.run = r.run AND n.user_id = u.user_id)
  UNION ALL
  SELECT run, user_id, display_name, organization_name, user_type, state, zip, email, office_phone, deleted FROM newest WHERE op = 'upsert'
),
activity AS (
  SELECT run, creator_user_id AS user_id, count(*) AS requests, count(*) FILTER (is_real) AS real_requests, min(created_at) AS first_touch, max(created_at) AS last_touch
  FROM runs, (SELECT DISTINCT ON (request_id) * FROM user_requests) WHERE created_at <= cut_off GROUP BY ALL
),
staged AS (
  SELECT m.*, coalesce(requests, 0) AS requests, coalesce(real_requests, 0) AS real_requests, first_touch, last_touch
  FROM members m LEFT JOIN activity a USING (run, user_id)
),
pairs AS (
  SELECT coalesce(b.user_id, a.user_id) AS user_id, a, b,
    CASE WHEN a.user_id IS NULL THEN 'inserted'
         WHEN b.user_id IS NULL THEN 'unchanged'
         WHEN (nullif(trim(a.display_name), ''), nullif(trim(a.organization_name), ''), a.user_type, nullif(trim(a.state), ''), nullif(trim(a.zip), ''), nullif(trim(a.email), ''),
               nullif(trim(a.office_phone), ''), a.deleted, a.requests, a.real_requests, a.first_touch, a.last_touch)
              IS DISTINCT FROM
              (nullif(trim(b.display_name), ''), nullif(trim(b.organization_name), ''), b.user_type, nullif(trim(b.state), ''), nullif(trim(b.zip), ''), nullif(trim(b.email), ''),
               nullif(trim(b.office_phone), ''), b.deleted, b.requests, b.real_requests, b.first_touch, b.last_touch)
         THEN 'updated' ELSE 'unchanged' END AS action
  FROM (SELECT * FROM staged WHERE run = 1) a FULL JOIN (SELECT * FROM staged WHERE run = 2) b USING (user_id)
),
chosen AS (SELECT CASE WHEN action = 'unchanged' THEN a ELSE b END AS s, action FROM pairs)
SELECT s.user_id, s.display_name, s.organization_name, s.user_type, s.state, s.zip, s.email, s.office_phone, s.deleted,
       s.requests, s.real_requests, s.first_touch, s.last_touch, action
FROM chosen
