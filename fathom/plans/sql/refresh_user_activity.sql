WITH last AS (
  SELECT CAST(max_by(start_time, run_id) AS DATE) AS as_of_date FROM refresh_runs WHERE end_time IS NOT NULL
), m AS (
  SELECT (SELECT min_by(max_request_id, run_id) FROM refresh_runs r WHERE CAST(r.start_time AS DATE) = last.as_of_date - 1) AS mark FROM last
), per AS (
  SELECT creator_user_id, min(created_at) AS first_touch, max(created_at) AS last_touch
  FROM user_requests, m WHERE creator_user_id IS NOT NULL AND (m.mark IS NULL OR request_id >= m.mark)
  GROUP BY creator_user_id
)
SELECT u.user_id, p.first_touch, p.last_touch FROM app_users u LEFT JOIN per p ON p.creator_user_id = u.user_id
