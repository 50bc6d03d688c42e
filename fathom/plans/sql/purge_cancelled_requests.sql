SELECT * FROM user_requests WHERE NOT coalesce(status = 'cancelled', false)
