SELECT u.user_id, (SELECT max(created_at) FROM user_requests r WHERE r.creator_user_id = u.user_id) AS last_request FROM app_users u
