WITH ranked AS (
  SELECT request_id, lower(trim(status)) AS status,
         row_number() OVER (PARTITION BY request_id ORDER BY changed_at DESC, change_id DESC NULLS LAST, lower(trim(status)) DESC) AS rn
  FROM request_status_changes
  WHERE status IS NOT NULL AND changed_at IS NOT NULL
)
SELECT r.* REPLACE (coalesce(h.status, r.status) AS status)
FROM user_requests r LEFT JOIN ranked h ON h.request_id = r.request_id AND h.rn = 1
