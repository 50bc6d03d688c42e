SELECT run_id, start_time, end_time, CAST(NULL AS BIGINT) AS rows_loaded, max_request_id FROM refresh_runs
