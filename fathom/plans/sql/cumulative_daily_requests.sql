WITH req AS (SELECT DISTINCT ON (request_id) * FROM user_requests), d AS (
  SELECT CAST(created_at AS DATE) AS request_date, count(*) AS requests, count(*) FILTER (WHERE coalesce(is_real, false)) AS real_requests
  FROM req GROUP BY CAST(created_at AS DATE)
)
SELECT request_date, requests, real_requests, CAST(sum(requests) OVER (ORDER BY request_date) AS BIGINT) AS cumulative_requests,
       CAST(sum(real_requests) OVER (ORDER BY request_date) AS BIGINT) AS cumulative_real
FROM d
