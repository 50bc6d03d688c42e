WITH latest AS (
  SELECT * FROM request_status_changes
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY changed_at DESC, change_id DESC) = 1
), timed AS (
  SELECT lower(rtrim(r.revenue_source, ' ')) AS revenue_source,
         CASE WHEN lower(trim(c.status, ' ')) IN ('approved', 'denied', 'cancelled')
              THEN (epoch_us(c.changed_at) - epoch_us(r.created_at)) / 1000000.0 END AS seconds
  FROM (SELECT DISTINCT * FROM user_requests) r LEFT JOIN latest c ON c.request_id = r.request_id
)
SELECT revenue_source, count(*) AS requests, count(seconds) AS finished, avg(seconds) AS mean_seconds,
       quantile_cont(seconds, 0.5) AS median_seconds, max(seconds) AS max_seconds
FROM timed GROUP BY revenue_source
