WITH req AS (SELECT DISTINCT ON (request_id) * FROM user_requests),
per AS (
  SELECT creator_user_id, CAST(count(*) AS DOUBLE) AS requests,
         CAST(count(*) FILTER (WHERE coalesce(is_real, false)) AS DOUBLE) AS real_requests,
         CAST(count(*) FILTER (WHERE coalesce(is_real, false) AND coalesce(starts_with(lower(api_client), 'relayh'), false)) AS DOUBLE) AS relay_requests,
         CAST(count(DISTINCT CAST(created_at AS DATE)) AS DOUBLE) AS active_days, CAST(count(DISTINCT drug_name) AS DOUBLE) AS drugs
  FROM req WHERE creator_user_id IS NOT NULL GROUP BY creator_user_id
), l AS (UNPIVOT (SELECT * FROM per) ON requests, real_requests, relay_requests, active_days, drugs INTO NAME x VALUE xv)
SELECT a.x, b.x AS y,
       CASE WHEN stddev_pop(a.xv) > 0 AND stddev_pop(b.xv) > 0 THEN (CASE WHEN a.x = b.x THEN 1.0 ELSE corr(a.xv, b.xv) END) END AS r
FROM l a JOIN l b ON a.creator_user_id = b.creator_user_id
GROUP BY a.x, b.x
