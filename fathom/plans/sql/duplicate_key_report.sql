SELECT 'app_users' AS table_name, CAST(user_id AS VARCHAR) AS key_value, CASE WHEN user_id IS NULL THEN 'null' ELSE 'duplicate' END AS problem, count(*) AS "rows"
FROM app_users GROUP BY user_id HAVING user_id IS NULL OR count(*) >= 2
UNION ALL
SELECT 'user_updates', CAST(update_id AS VARCHAR), CASE WHEN update_id IS NULL THEN 'null' ELSE 'duplicate' END, count(*)
FROM user_updates GROUP BY update_id HAVING update_id IS NULL OR count(*) >= 2
UNION ALL
SELECT 'user_identifiers', CAST(link_id AS VARCHAR), CASE WHEN link_id IS NULL THEN 'null' ELSE 'duplicate' END, count(*)
FROM user_identifiers GROUP BY link_id HAVING link_id IS NULL OR count(*) >= 2
UNION ALL
SELECT 'user_requests', CAST(request_id AS VARCHAR), CASE WHEN request_id IS NULL THEN 'null' ELSE 'duplicate' END, count(*)
FROM user_requests GROUP BY request_id HAVING request_id IS NULL OR count(*) >= 2
