WITH old AS (SELECT DISTINCT user_id FROM app_users),
fresh AS (
  SELECT user_id, min(changed_at) AS first_change FROM user_updates WHERE user_id NOT IN (SELECT user_id FROM old) GROUP BY user_id
)
SELECT user_id, row_number() OVER (ORDER BY user_id) AS user_key, false AS is_new FROM old
UNION ALL
SELECT user_id, (SELECT count(*) FROM old) + row_number() OVER (ORDER BY first_change, user_id) AS user_key, true AS is_new FROM fresh
