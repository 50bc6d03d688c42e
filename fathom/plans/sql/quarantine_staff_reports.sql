SELECT report_id, fetched_at, CASE WHEN status_code <> 200 THEN 'http_error' ELSE 'malformed' END AS reason,
       CAST(length(body) AS INTEGER) AS body_chars
FROM staff_reports
WHERE NOT (status_code = 200 AND coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' AND coalesce(json_type(body, '$.Report_Entry') = 'ARRAY', false) ELSE false END, false))
