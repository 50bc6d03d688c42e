WITH req AS (SELECT DISTINCT ON (request_id) * FROM user_requests), per AS (
  SELECT creator_user_id, revenue_source, count(*) AS amount, count(*) FILTER (WHERE coalesce(is_real, false)) AS rl
  FROM req WHERE creator_user_id IS NOT NULL GROUP BY creator_user_id, revenue_source
)
SELECT revenue_source, count(*) AS creators,
       sum(CASE WHEN rl / amount < 0.90 THEN 0.02 WHEN rl / amount < 0.99 THEN 0.03 WHEN rl / amount < 10 THEN 0.04 ELSE 0 END * amount)::DOUBLE AS total
FROM per GROUP BY revenue_source
