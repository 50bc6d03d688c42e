WITH req AS (SELECT DISTINCT ON (request_id) * FROM user_requests)
SELECT creator_user_id, count(*) AS requests, count(*) FILTER (WHERE coalesce(is_real, false)) AS real_requests,
       count(*) FILTER (WHERE coalesce(is_real, false) AND coalesce(starts_with(lower(api_client), 'relayh'), false)) AS relay_requests
FROM req WHERE creator_user_id IS NOT NULL GROUP BY creator_user_id
