WITH req AS (SELECT DISTINCT ON (request_id) * FROM user_requests), per AS (
  SELECT creator_user_id, min(created_at) AS first_touch,
         count(*) FILTER (WHERE coalesce(is_real, false)) AS r,
         count(*) FILTER (WHERE coalesce(is_real, false) AND coalesce(starts_with(lower(api_client), 'relayh'), false)) AS y
  FROM req WHERE creator_user_id IS NOT NULL GROUP BY creator_user_id
)
SELECT creator_user_id, first_touch, CAST(DATE '2026-05-01' - CAST(first_touch AS DATE) AS INTEGER) AS days,
       CAST(CASE WHEN DATE '2026-05-01' - CAST(first_touch AS DATE) = 0 THEN r
                 ELSE round(CAST(r AS DECIMAL(38,10)) / (DATE '2026-05-01' - CAST(first_touch AS DATE)), 4) END AS DECIMAL(18,4)) AS real_per_day,
       CAST(CASE WHEN DATE '2026-05-01' - CAST(first_touch AS DATE) = 0 THEN y
                 ELSE round(CAST(y AS DECIMAL(38,10)) / (DATE '2026-05-01' - CAST(first_touch AS DATE)), 4) END AS DECIMAL(18,4)) AS relay_per_day
FROM per
